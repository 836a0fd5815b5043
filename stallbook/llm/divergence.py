"""Quality filtering based on a document's divergence from per-language reference distributions.

Prose in a given language has stable character-class and common-word frequencies; menus, tables,
all-caps text and symbol noise don't. Both histograms are compared with the language's reference
using Jensen-Shannon distance, from 0 (identical) to 1 (disjoint). Implemented entirely in Spark SQL.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from stallbook.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    join_results,
    join_by_key,
    key_columns,
    settle,
    text_or_empty,
)
from stallbook.operators.ordering import descending, top

# Character classes for the histogram. Separate bins cover a to z, spaces and all other characters.
_CHARACTER_CLASSES = (
    r"\p{Ll}",
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r"\x09-\x0D",
    r".,",
    r"\p{P}&&[^.,]",
    r"\p{S}",
)
_SYMBOLS = r"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HISTOGRAMS = ("char", "word")
_MAX_PREFILTER_LANGUAGES = 200


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds. ``noise`` is the tolerance, as a multiple of expected sampling error."""

    min_words: int = 50
    max_repeated_percent: int = 50
    common_words: int = 32
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    noise: float = 1.5


def judge_quality(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Add counts, ``base_failed``, ``char_distance``, ``word_distance`` and the ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated trigrams).
    Texts that are too short or too repetitive are marked ``base_failed`` and never kept, as are
    null and empty texts, whose distances are null. Distance thresholds are inclusive.

    References are learned per ``lang`` from ``trusted``, which defaults to ``docs``; duplicate
    rows contribute once. A row with a null or unknown language is compared with the language whose
    common words it matches most, with ties going to the largest language. If no reference is
    available, distances are null and only the count checks apply.
    """
    vocabulary = _find_common_words(
        docs if trusted is None else trusted, rules.common_words
    )
    profiles = _build_profiles(docs, vocabulary, rules)
    training_profiles = (
        profiles if trusted is None else _build_profiles(trusted, vocabulary, rules)
    )

    # The initial references include low-quality texts, so refit on only the texts that pass them.
    initial_references = _build_reference_distributions(
        training_profiles.filter(~col("base_failed"))
    )
    references = _build_reference_distributions(
        _compare_to_references(training_profiles, initial_references, rules).filter(
            "kept"
        )
    )
    references = settle(
        references.union(initial_references.join(references, "language", "left_anti"))
    )

    result_columns = [
        *_COUNT_COLUMNS,
        "base_failed",
        "char_distance",
        "word_distance",
        "kept",
    ]
    results = _compare_to_references(profiles, references, rules).select(
        *DOC_KEY, "lang", *result_columns
    )
    return join_results(docs, results, also_by=["lang"])


def jensen_shannon_distance(counts: Column, total: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between ``counts / total`` and ``reference``."""

    def bin_divergence(count: Column, q: Column) -> Column:
        p = count / total
        return (
            sum(when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q))
            / 2
        )

    divergence = aggregate(
        zip_with(counts, reference, bin_divergence), lit(0.0), lambda acc, x: acc + x
    )
    return when(
        (total > 0) & reference.isNotNull(), sqrt(greatest(divergence, lit(0.0)))
    )


def _extract_words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _find_common_words(docs: DataFrame, top_n: int) -> DataFrame:
    """Return the top words (``common``) and their total count (``uses``) per ``language``."""
    words = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("language"),
        explode(_extract_words()).alias("word"),
    )
    word_counts = words.groupBy("language", "word").count()
    top_words = top(
        word_counts, top_n, descending("count", then="word"), per=["language"]
    )
    common_words = sort_array(collect_list("word")).alias("common")
    return settle(
        top_words.groupBy("language").agg(common_words, F.sum("count").alias("uses"))
    )


def _build_profiles(
    docs: DataFrame, vocabulary: DataFrame, rules: QualityThresholds
) -> DataFrame:
    """Compute each text's quality features. Only unknown-language texts are joined by key."""
    words = col("words")
    remaining_chars = col("rest")
    texts = docs.select(*key_columns(), "lang", text_or_empty().alias("text"))
    features = _with_language(texts, vocabulary).select(
        *DOC_KEY,
        "lang",
        struct("language", "common").alias("own"),
        _extract_words().alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        length("text").alias("n_chars"),
        (octet_length("text") - octet_length(replace("text", lit(" ")))).alias(
            "spaces"
        ),
        # This strips most characters, so the remaining classes are cheap to count.
        regexp_replace("text", "[a-z ]+", "").alias("rest"),
    )
    features = features.withColumns(
        {
            "marks": _sorted_trigram_keys(words),
            "classes": array(
                *(
                    _count_matching_chars(remaining_chars, char_class)
                    for char_class in _CHARACTER_CLASSES
                )
            ),
        }
    )
    features = features.withColumns(
        {
            "triples": _candidate_duplicate_trigrams(words, col("marks")),
            "places": _common_word_indices(vocabulary),
        }
    )
    word_counts = transform(
        "own.common", lambda _, i: size("places") - size(array_remove("places", i + 1))
    )
    n_ascii_lowercase = col("n_chars") - col("spaces") - length(remaining_chars)
    counts = {
        "n_words": size(words),
        "word_chars": col("n_chars")
        - col("spaces")
        - _count_matching_chars(remaining_chars, r"\x09-\x0D"),
        "n_symbols": _count_matching_chars(remaining_chars, _SYMBOLS),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("triples")),
    }
    profiles = features.select(
        *DOC_KEY,
        "lang",
        "own.language",
        "n_chars",
        *(value.cast("bigint").alias(name) for name, value in counts.items()),
        concat(array(n_ascii_lowercase, "spaces"), "classes").alias("char_counts"),
        word_counts.alias("word_counts"),
    ).dropDuplicates([*DOC_KEY, "lang"])

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated_percent * n_words
    )
    histograms = {
        f"{kind}_counts": _append_remainder(col(f"{kind}_counts"), col(f"n_{kind}s"))
        for kind in _HISTOGRAMS
    }
    return settle(profiles.withColumns({"base_failed": base_failed, **histograms}))


def _common_word_indices(vocabulary: DataFrame) -> Column:
    """Return each candidate word's 1-based index in its language's common words, or 0 if absent.

    With few languages, a set lookup filters out most words first without changing the final counts.
    """
    words = col("words")
    language_rows = vocabulary.take(_MAX_PREFILTER_LANGUAGES)
    if len(language_rows) < _MAX_PREFILTER_LANGUAGES:
        all_common_words = sorted(
            {word for row in language_rows for word in row.common}
        )
        words = F.filter(words, lambda word: word.isin(all_common_words))
    return transform(words, lambda word: array_position("own.common", word))


def _with_language(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each text's labelled or inferred ``language`` and that language's ``common`` words."""
    join_condition = col("lang") == col("language")
    fallback = vocabulary.orderBy(*descending("uses", then="language")).first()
    unmatched_texts = texts.join(vocabulary, join_condition, "left_anti")
    if fallback is None or unmatched_texts.isEmpty():
        return texts.join(vocabulary, join_condition, "left")
    inferred = (
        join_by_key(
            unmatched_texts, _infer_languages(unmatched_texts, vocabulary), "left"
        )
        .withColumn("language", coalesce("language", lit(fallback.language)))
        .join(vocabulary, "language")
    )
    return texts.join(vocabulary, join_condition).unionByName(inferred)


def _infer_languages(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Infer each text's ``language`` by common-word overlap. Texts with no overlap are omitted."""
    common_words = vocabulary.select(
        "language", "uses", explode("common").alias("word")
    )
    sort_key = struct(-col("count"), -col("uses"), "language")
    return settle(
        texts.select(*DOC_KEY, explode(array_distinct(_extract_words())).alias("word"))
        .join(common_words, "word")
        .groupBy(*DOC_KEY, "language", "uses")
        .count()
        .groupBy(*DOC_KEY)
        .agg(F.min(sort_key)["language"].alias("language"))
    )


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))


def _append_remainder(counts: Column, total: Column) -> Column:
    return array_append(
        counts, aggregate(counts, total.cast("int"), lambda acc, x: acc - x)
    )


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys, packing hash (high bits) and position into a bigint for speed."""

    def pack_key(word: Column, i: Column) -> Column:
        trigram_hash = F.hash(word, get(words, i + 1), get(words, i + 2))
        return shiftleft(trigram_hash.cast("bigint"), 32) + i

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, pack_key))


def _candidate_duplicate_trigrams(words: Column, trigram_keys: Column) -> Column:
    """Return the trigrams with a repeated hash, sorted so that identical trigrams are adjacent."""

    def has_duplicate_hash(key: Column, i: Column) -> Column:
        prev_diff, next_diff = (
            shiftright(key.bitwiseXOR(get(trigram_keys, i + offset)), 32)
            for offset in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def extract_trigram(key: Column) -> Column:
        position = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            F.slice(words, position + 1, 3).alias("run"), position.alias("place")
        )

    return sort_array(
        transform(F.filter(trigram_keys, has_duplicate_hash), extract_trigram)
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, i: Column) -> Column:
        return (trigram.run == get(trigrams, i - 1).run) | (
            trigram.run == get(trigrams, i + 1).run
        )

    covered_positions = transform(
        F.filter(trigrams, is_duplicate), lambda t: sequence(t.place, t.place + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _build_reference_distributions(profiles: DataFrame) -> DataFrame:
    """Average the normalized document histograms for each language."""
    histograms = array(
        *(
            struct(
                lit(kind).alias("kind"),
                col(f"{kind}_counts").alias("counts"),
                col(f"n_{kind}s").cast("bigint").alias("total"),
            )
            for kind in _HISTOGRAMS
        )
    )
    bin_means = (
        profiles.filter(col("language").isNotNull() & (col("n_words") > 0))
        .select("language", inline(histograms))
        .select("language", "kind", "total", posexplode("counts").alias("bin", "count"))
        .groupBy("language", "kind", "bin")
        .agg(avg(col("count") / col("total")).alias("share"))
    )

    def collect_distribution(kind: str) -> Column:
        bins = collect_list(when(col("kind") == kind, struct("bin", "share")))
        return sort_array(bins)["share"].alias(f"{kind}_shares")

    return settle(
        bin_means.groupBy("language").agg(*map(collect_distribution, _HISTOGRAMS))
    )


def _compare_to_references(
    profiles: DataFrame, references: DataFrame, rules: QualityThresholds
) -> DataFrame:
    """Add ``char_distance``, ``word_distance`` and the ``kept`` flag.

    Even a sample of ``n`` draws from the reference's ``k`` bins has an expected divergence of about
    ``(k - 1) / (8 n ln 2)``, so the thresholds are relaxed for short texts.
    """
    scored = profiles.join(references, "language", "left")
    is_kept = ~col("base_failed")
    for kind, threshold in zip(
        _HISTOGRAMS, (rules.max_char_distance, rules.max_word_distance)
    ):
        counts = col(f"{kind}_counts")
        total = col(f"n_{kind}s")
        distance_col = f"{kind}_distance"
        scored = scored.withColumn(
            distance_col, jensen_shannon_distance(counts, total, col(f"{kind}_shares"))
        )
        sampling_error = try_divide(size(counts) - 1, total * (8 * log(2)))
        is_kept &= coalesce(
            col(distance_col) <= sqrt(threshold**2 + rules.noise * sampling_error),
            lit(True),
        )
    return scored.withColumn("kept", is_kept)
