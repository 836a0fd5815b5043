"""Filter pages by URL, applying allow/block rules first and falling back to term matching.

An Aho-Corasick automaton finds all terms of a weighted vocabulary in a single pass over a URL.
Matches only count between word boundaries, which avoids false positives such as "Essex" and
"alphabet". Hostnames concatenate words, so the edge of another valid match also counts as a
boundary, as in "casinobonus".
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from stallbook.llm.documents import with_struct_fields
from stallbook.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRuleIndex,
    UrlRule,
    resolve_rules,
    extract_host_and_path,
    url_join_key,
)
from stallbook.llm.url_terms import SOFT_SCORE_THRESHOLD, SOFT_TERMS, STRICT_TERMS

_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
_RESULT_FIELDS = {
    "host": ("string", pa.string()),
    "path": ("string", pa.string()),
    "rule": ("string", pa.string()),
    "verdict": ("string", pa.string()),
    "strict_terms": ("array<string>", pa.list_(pa.string())),
    "soft_terms": ("array<string>", pa.list_(pa.string())),
    "soft_weight": ("bigint", pa.int64()),
}


def _normalize_words(text: str) -> str:
    """Percent-decode, NFKC-normalize and casefold text, replacing non-letter runs with a space."""
    return _NON_LETTER_PATTERN.sub(
        " ", unicodedata.normalize("NFKC", unquote(text)).casefold()
    ).strip()


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and weights used to block URLs.

    A URL is blocked by any ``strict`` term, or by distinct ``soft`` terms whose weights sum to at
    least ``limit``. Terms are case-insensitive, and any run of non-letters is treated as a space.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, int] = field(default_factory=SOFT_TERMS.copy)
    limit: int = SOFT_SCORE_THRESHOLD

    def __post_init__(self):
        if self.limit < 1 or not all(
            0 < weight < self.limit for weight in self.soft.values()
        ):
            raise ValueError(
                "A soft term must weigh more than nothing and less than the limit."
            )
        if not all(_normalize_words(term) for term in [*self.strict, *self.soft]):
            raise ValueError("Every term needs a letter.")


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] | DataFrame = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule`` and ``verdict`` columns.

    The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased.
    The path continues up to a "?" or "#". Both are empty if there is no "://". The longest matching
    rule wins; ties prefer block rules, then the longer host. If no rule matches, ``rule`` is null
    and the vocabulary determines the verdict. Terms are matched against the full percent-decoded
    URL, without truncation, and reported in ``strict_terms``, ``soft_terms`` and ``soft_weight``.

    An iterable of ``rules`` is serialized with the tasks and needs no shuffle. Pass a large
    blocklist as a DataFrame of ``verdict``, ``host`` and ``path`` instead: it is joined, so it can
    be any size.

    Null and empty URLs are allowed. Rows are classified independently, so duplicates are preserved
    and empty input returns no rows. Other columns pass through unless an output column has the
    same name.
    """
    if not isinstance(rules, DataFrame):
        return _with_classification(pages, UrlRuleIndex(rules), vocabulary)
    classified = _with_classification(pages, UrlRuleIndex(()), vocabulary)
    rule_matches = resolve_rules(
        pages.select(*extract_host_and_path(_url_or_empty())).toDF("host", "path"),
        rules,
    )
    join_key = rule_matches["place"]
    best_match = rule_matches["fit"]
    joined = classified.join(
        rule_matches,
        url_join_key(classified["host"], classified["path"]) == join_key,
        "left",
    )
    overrides = {
        "rule": best_match["rule"],
        "verdict": coalesce(best_match["verdict"], "verdict"),
    }
    return joined.withColumns(overrides).drop(join_key, best_match)


def drop_blocked(
    pages: DataFrame,
    rules: Iterable[UrlRule] | DataFrame = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`classify_urls` allows, unchanged."""
    classified = classify_urls(
        pages.select("url", struct("*").alias("row")), rules, vocabulary
    )
    return classified.filter(col("verdict") == ALLOW).select("row.*")


def _url_or_empty() -> Column:
    return coalesce(make_valid_utf8("url"), lit(""))


def _with_classification(
    pages: DataFrame, rule_index: UrlRuleIndex, vocabulary: UrlVocabulary
) -> DataFrame:
    result_type = pa.struct(
        {name: arrow_type for name, (_, arrow_type) in _RESULT_FIELDS.items()}
    )

    @arrow_udf(
        ", ".join(
            f"{name} {sql_type}" for name, (sql_type, _) in _RESULT_FIELDS.items()
        )
    )
    def classify_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = _TermMatcher(vocabulary)

        def classify_row(url: str, host: str, path: str) -> tuple:
            strict, soft, weight = matcher.weigh(url)
            if rule := rule_index.longest_fit(host, path):
                return host, path, rule.name, rule.verdict, strict, soft, weight
            verdict = BLOCK if strict or weight >= vocabulary.limit else ALLOW
            return host, path, None, verdict, strict, soft, weight

        for columns in batches:
            yield pa.array(
                map(classify_row, *(column.to_pylist() for column in columns)),
                result_type,
            )

    return with_struct_fields(
        pages,
        classify_udf(_url_or_empty(), *extract_host_and_path(_url_or_empty())),
        list(_RESULT_FIELDS),
    )


class _TermMatcher:
    """Aho-Corasick matcher for vocabulary terms in URLs."""

    def __init__(self, vocabulary: UrlVocabulary):
        self._strict = set(map(_normalize_words, vocabulary.strict))
        self._weights = {
            _normalize_words(term): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in [*self._strict, *self._weights]:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def weigh(self, url: str) -> tuple[list[str], list[str], int]:
        """Return a URL's distinct strict terms, distinct soft terms and total soft term weight."""
        terms = (
            self._bounded_terms(_normalize_words(url))
            if len(self._automaton)
            else set()
        )
        soft = sorted(terms - self._strict)
        return (
            sorted(terms & self._strict),
            soft,
            sum(self._weights[term] for term in soft),
        )

    def _bounded_terms(self, text: str) -> set[str]:
        """Return terms in contiguous chains of matches that start and end at word boundaries."""
        left_bounded, ends = [], set()
        for last_index, term in self._automaton.iter(text):
            start = last_index + 1 - len(term)
            end = last_index + 1
            if start == 0 or text[start - 1] == " " or start in ends:
                left_bounded.append((start, end, term))
                ends.add(end)
        terms, starts = set(), set()
        for start, end, term in reversed(left_bounded):
            if end == len(text) or text[end] == " " or end in starts:
                terms.add(term)
                starts.add(start)
        return terms
