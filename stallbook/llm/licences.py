"""Licence detection by matching digests of normalized text.

Copies of a licence can differ in case, punctuation, line wrapping, list markers, copyright lines
and a few spellings, much as the SPDX matching guidelines describe. Normalization removes these
differences, so copies can be matched with a hash join on their digest. Only full-text matches count,
so modified licences and prose that mentions a licence are not reported. A notice must be a complete
line, paragraph or document. A multi-line licence may start at any line: wherever its prefix matches,
a substring of the licence's length is hashed. Implemented entirely in Spark SQL.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    format_string,
    from_json,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
    when,
)

from stallbook.llm.documents import (
    DOC_KEY,
    join_results,
    join_by_key,
    key_columns,
    settle,
    materialize_with_metrics,
    text_or_empty,
)
from stallbook.llm.known_licences import (
    LICENCE_TERMS,
    get_licence_aliases,
    get_licence_texts,
    get_long_licence_texts,
    get_notice_prefixes,
)

# Maps spelling variants to their canonical form, using stems where possible.
_SPELLING_REPLACEMENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"\n[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = rf"{_LINE_PREFIX_PATTERN}(?:copyright[ :]*+(?:\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\) *+\d{{4}})"
_RIGHTS_RESERVED_TEXT = "all rights reserved"
_COPYRIGHT_LINE_PATTERN = (
    rf"{_COPYRIGHT_PATTERN}[^\n]*+(?:{_LINE_PREFIX_PATTERN}{_RIGHTS_RESERVED_TEXT}\.?)?"
)
_COPYRIGHT_RESERVED_PATTERN = (
    rf"{_COPYRIGHT_PATTERN}[^\n]*?(?:{_LINE_PREFIX_PATTERN})?{_RIGHTS_RESERVED_TEXT}"
)
_LIST_MARKER_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}\(?(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)] "
)

# Shorter paragraphs, such as a licence's title or address, aren't reported as partial matches.
_MIN_PARAGRAPH_LENGTH = 100
_PREFIX_LENGTH = 12
# Distinguishes a prefix key from a full line with the same characters.
_PREFIX_MARKER = "^"
# Each row holds a digest and a few short names, so this caps the broadcast at tens of megabytes.
_MAX_BROADCAST_DIGESTS = 200_000


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licences and notices as ``licence``, ``terms`` and ``text``."""

    def to_dataframe(rows: list[tuple[str, str, list[str]]]) -> DataFrame:
        rows_json = json.dumps(
            [dict(zip(("licence", "terms", "texts"), row)) for row in rows]
        )
        schema = "array<struct<licence: string, terms: string, texts: array<string>>>"
        licences = spark.range(0, 1, 1, 1).select(
            inline(from_json(lit(rows_json), schema))
        )
        return licences.select("licence", "terms", explode("texts").alias("text"))

    prefixes = split(lit("\n".join(get_notice_prefixes())), "\n")
    notices = transform(prefixes, lambda prefix: concat_ws(" ", prefix, "text"))
    texts = to_dataframe(get_licence_texts() + get_long_licence_texts())
    return texts.union(
        to_dataframe(get_licence_aliases()).withColumn("text", explode(notices))
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add the sorted ``licences`` found, their strictest ``terms``, ``is_licence_text``, ``parts``.

    ``is_licence_text`` is true when the whole document is a licence or notice, in which case only
    that licence is reported. ``parts`` lists partial matches, where a long paragraph matches but the
    full text does not. These don't affect ``terms``, since the rest may have been modified. A shared
    paragraph is attributed to the shortest licence, and identical texts to the first by name.
    "All rights reserved" in a copyright line commonly precedes a licence, so it only counts when no
    licence is found.

    Documents without a match, including null or empty ones, get empty arrays and null terms.
    ``catalogue`` has the schema of :func:`build_licence_catalogue`; unknown terms rank as strictest.
    """
    lookup = _build_digest_lookup(
        build_licence_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    prefix = when(startswith("passage", lit(_PREFIX_MARKER)), substr("passage", lit(2)))
    passages = _extract_passages(texts).select(
        *DOC_KEY, "whole", "weak", prefix.alias("opening"), _digest()
    )
    hits, metrics = materialize_with_metrics(
        passages.join(lookup, "digest"), openings=count("opening")
    )
    if metrics["openings"]:
        candidates = _extract_candidate_line_runs(
            texts, hits.dropna(subset="opening")
        ).select(*DOC_KEY, _digest())
        hits = hits.unionByName(
            candidates.join(lookup, "digest"), allowMissingColumns=True
        )

    terms_order = array_append(lit(list(LICENCE_TERMS)), col("terms"))
    strictness = array_position(terms_order, col("terms")).alias("strictness")
    match = when(isnotnull("licence"), struct(strictness, "terms", "licence"))
    full_doc_match = F.max(when(col("whole"), match))
    strong_matches = collect_set(when(~col("weak").eqNullSafe(True), match))
    matches = when(full_doc_match.isNotNull(), array(full_doc_match)).when(
        F.size(strong_matches) > 0, strong_matches
    )
    matches_by_doc = hits.groupBy(*DOC_KEY).agg(
        matches.otherwise(collect_set(match)).alias("matches"),
        collect_set("part_of").alias("part_of"),
        full_doc_match.isNotNull().alias("is_licence_text"),
    )
    licence_names = col("matches")["licence"]
    partial_matches = F.filter(
        "part_of", lambda licences: ~arrays_overlap(licences, licence_names)
    )
    findings = matches_by_doc.select(
        *DOC_KEY,
        sort_array(array_distinct(licence_names)).alias("licences"),
        array_max("matches")["terms"].alias("terms"),
        "is_licence_text",
        sort_array(
            array_distinct(transform(partial_matches, lambda licences: licences[0]))
        ).alias("parts"),
    )
    defaults = {"licences": array(), "is_licence_text": lit(False), "parts": array()}
    filled_columns = {name: coalesce(name, value) for name, value in defaults.items()}
    return join_results(docs, settle(findings)).withColumns(filled_columns)


def normalize_lines(text: Column) -> Column:
    """Normalize case and spelling, keeping only letters, digits and line breaks."""
    return _canonicalize(_normalize_case_and_newlines(text))


def _normalize_case_and_newlines(text: Column) -> Column:
    return concat(lit("\n"), lower(regexp_replace(text, r"\r\n?", "\n")))


def _canonicalize(lowercased: Column) -> Column:
    text = regexp_replace(
        lowercased, f"{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN}", "\n"
    )
    text = regexp_replace(text, r"copyright(\W++)owner", "copyright$1holder")
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")


def _with_normalized_forms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its normalized ``lines``, ``paragraphs`` and ``joined`` full text.

    ``reserves`` flags "all rights reserved" in a copyright line, since normalization strips those.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    lowercased = col("lowered")
    has_rights_reserved = lowercased.contains(_RIGHTS_RESERVED_TEXT) & lowercased.rlike(
        _COPYRIGHT_RESERVED_PATTERN
    )
    texts = texts.select(
        *other_columns, _normalize_case_and_newlines(col("text")).alias("lowered")
    )
    texts = texts.select(
        *other_columns,
        _canonicalize(lowercased).alias("text"),
        has_rights_reserved.alias("reserves"),
    )
    delimited_paragraphs = replace(replace("text", lit("\n\n"), lit(" ")), lit("\n"))
    return texts.select(
        *other_columns,
        "reserves",
        array_remove(split("text", "\n"), "").alias("lines"),
        split(delimited_paragraphs, " ").alias("paragraphs"),
        replace("text", lit("\n")).alias("joined"),
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per ``passage`` to look up.

    ``whole`` flags the full text, and ``weak`` flags a copyright line's "all rights reserved".
    """

    def build_line_prefix(line: Column, index: Column) -> Column:
        joined_lines = array_join(F.slice("lines", index + 1, _PREFIX_LENGTH), "")
        has_full_prefix = substring(line, _PREFIX_LENGTH, 1) != ""
        return _prefix_key(when(has_full_prefix, line).otherwise(joined_lines))

    rights_reserved = array(
        when(col("reserves"), _RIGHTS_RESERVED_TEXT.replace(" ", ""))
    )
    candidates = concat(
        array("joined"), "paragraphs", "lines", transform("lines", build_line_prefix)
    )
    # Compute the length before exploding, or every passage row would carry a copy of the text.
    passage_arrays = _with_normalized_forms(texts).select(
        *DOC_KEY,
        octet_length("joined").alias("text_bytes"),
        concat(rights_reserved, array_distinct(candidates)).alias("all"),
    )
    passages = passage_arrays.select(
        *DOC_KEY, "text_bytes", posexplode_outer("all").alias("at", "passage")
    )
    passage_bytes = octet_length("passage")
    is_weak = col("at") == 0
    flags = {"weak": is_weak, "whole": ~is_weak & (passage_bytes == col("text_bytes"))}
    return passages.filter(passage_bytes > 0).withColumns(flags)


def _extract_candidate_line_runs(texts: DataFrame, prefix_hits: DataFrame) -> DataFrame:
    """Return a ``passage`` for each run of whole lines with a catalogue text's prefix and length."""
    targets = prefix_hits.withColumn("size", explode("sizes")).groupBy(*DOC_KEY)
    targets = settle(
        targets.agg(collect_set(struct("opening", "size")).alias("wanted"))
    )
    lines = concat(normalize_lines(col("text")), lit("\n")).alias("lines")
    candidate_docs = join_by_key(texts, targets).select(*DOC_KEY, lines, "wanted")

    prefix_pattern = regexp_replace("opening", ".", "$0\n*+")
    run_pattern = format_string(
        "\n(?=%s)(?=((?:.\n*+){%d}+)(?<=\n))", prefix_pattern, "size"
    )
    matched_run = explode_outer(regexp_extract_all("lines", run_pattern, 1)).alias(
        "run"
    )
    runs = candidate_docs.select(*DOC_KEY, "lines", inline("wanted")).select(
        *DOC_KEY, matched_run
    )
    return runs.withColumn("passage", replace("run", lit("\n")))


def _prefix_key(text: Column | str) -> Column:
    return concat(lit(_PREFIX_MARKER), substring(text, 1, _PREFIX_LENGTH))


def _digest(passage: Column | str = "passage") -> Column:
    return sha2(passage, 256).alias("digest")


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table with one row per ``digest``, populated according to what was hashed:

    - full text: its ``licence`` and ``terms``;
    - long paragraph: ``part_of``, the licences containing it, shortest first;
    - prefix: ``sizes``, the lengths of the multi-line texts that start with it.
    """
    texts = _with_normalized_forms(
        catalogue.select("licence", "terms", "text").dropna(subset="licence")
    )
    size, role = length("joined"), col("role")
    long_paragraphs = F.filter(
        "paragraphs", lambda text: length(text) >= _MIN_PARAGRAPH_LENGTH
    )
    prefix = when(F.size("lines") > 1, _prefix_key("joined"))
    passages = posexplode_outer(concat(array("joined", prefix), long_paragraphs))
    parent_licences = sort_array(
        collect_set(when(role > 1, struct("size", "licence")))
    )["licence"]
    lookup, metrics = materialize_with_metrics(
        texts.select(
            "licence", "terms", size.alias("size"), passages.alias("role", "passage")
        )
        .filter(col("passage") != "")
        .groupBy(_digest())
        .agg(
            F.min(when(role == 0, struct("licence", "terms"))).alias("entire"),
            when(F.size(parent_licences) > 0, array_distinct(parent_licences)).alias(
                "part_of"
            ),
            collect_set(when(role == 1, col("size"))).alias("sizes"),
        )
        .select("digest", "entire.*", "part_of", "sizes"),
        digests=count("*"),
    )
    can_broadcast = metrics["digests"] <= _MAX_BROADCAST_DIGESTS
    return lookup.hint("broadcast" if can_broadcast else "shuffle_hash")
