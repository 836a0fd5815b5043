"""DuckDB SQL for the predefined queries, covering columns that don't depend on a trained model."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Requires a crc32(text) UDF, since DuckDB has no built-in equivalent.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           translate(unnest(list_append({_WORDS_EXPR}, '')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM documents
), counts AS (SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT n FROM sizes) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM sizes))) AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc_id, held_out
"""

QUALITY_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_EXPR} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Bytes are hex-encoded, since a span boundary may fall inside a multi-byte character.
EXACT_REPEATS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT doc_id, bytes, unnest(range(octet_length(bytes) - 199)) AS place FROM texts),
windows AS (SELECT doc_id, place, md5_number(bytes[place + 1:place + 200]) AS digest FROM places),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1),
stops AS (FROM repeated UNION ALL SELECT doc_id, octet_length(bytes) FROM texts),
gaps AS (
    SELECT doc_id, place AS stop,
           coalesce(lag(place) OVER (PARTITION BY doc_id ORDER BY place) + 200, 0) AS start,
           lead(place) OVER (PARTITION BY doc_id ORDER BY place) IS NULL AS closing
    FROM stops QUALIFY start < stop OR start = 0 OR closing
)
SELECT doc_id, any_value(octet_length(bytes)) AS n_bytes,
       (n_bytes - sum(stop - start))::BIGINT AS n_removed, count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(hex(bytes[start + 1:stop]), '' ORDER BY start))) AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
GROUP BY doc_id
"""

_TERMS_EXPR = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""

BEST_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS_EXPR}) AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n, count(*) OVER () AS docs, sum(sum(tf)) OVER () AS terms
    FROM postings GROUP BY doc_id
), gains AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * docs // terms))) AS gain
    FROM postings JOIN lengths USING (doc_id)
), asked AS (SELECT DISTINCT item_id, unnest({_TERMS_EXPR}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score FROM asked JOIN gains USING (term)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""
