"""Unicode-aware text handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_union,
    btrim,
    concat,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    trim,
    upper,
)

# Every code point with the Unicode White_Space property, the set that (?U)\s matches.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DOTLESS_SMALL_I = "\N{LATIN SMALL LETTER DOTLESS I}"
_DOTTED_CAPITAL_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def decoded(content: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes and replacement characters."""
    return replace(make_valid_utf8(content), lit("\N{REPLACEMENT CHARACTER}"), lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def plain_form(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing consecutive whitespace into a single space."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def caseless(text: Column | str) -> Column:
    """Build a case-insensitive comparison key equivalent to full Unicode case folding.

    Lowercasing and then uppercasing merges the same characters as case folding ("ß" with
    "ss", the three sigmas), except that it would also merge the dotless "ı" with "i". That
    letter is therefore mapped to "İ", which cannot occur in lowercased text.
    """
    return upper(replace(lower(text), lit(_DOTLESS_SMALL_I), lit(_DOTTED_CAPITAL_I)))


def caseless_literal(text: str) -> Column:
    """Return the :func:`caseless` key of a Python string as a literal column."""
    return lit(text.lower().replace(_DOTLESS_SMALL_I, _DOTTED_CAPITAL_I).upper())


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of word characters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"(?U)\w+"), 0)


def phrases(text: Column | str) -> Column:
    """Extract the distinct :func:`words` and the bigrams of words separated by a single space."""
    bigrams = regexp_extract_all(lower(text), lit(r"(?U)(?=(\w++ \w++))\w++|\w++"), 1)
    return array_remove(array_union(words(text), bigrams), "")


def grams(text: Column | str, size: int) -> Column:
    """Extract the distinct n-grams of ``size`` code points, using ``size`` offset linear passes."""
    pattern = lit(f"(?s).{{{size}}}")
    ngram_arrays = (
        regexp_extract_all(substr(text, lit(offset + 1)), pattern, 0)
        for offset in range(size)
    )
    return array_distinct(concat(*ngram_arrays))


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def path_sort_key(path: Column | str) -> Column:
    """Build a key that sorts file paths by component, so "box/9" precedes "box-old/1".

    Separators are replaced with NUL, which sorts first and cannot appear in a file name.
    """
    return replace(path, lit("/"), lit("\0"))
