import sys
from datetime import datetime
from random import Random

from pyspark.sql.functions import col, lit

from stallbook.functions import dates, numbers, text
from tests.samples import NO_BREAK_SPACE
from tests.support import make_df, collect_tuples


def applied(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(column_fn(col("value"))))]


def test_caseless_groups_characters_exactly_like_casefold(spark):
    chars = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    cased_chars = [char for char in chars if {char.casefold(), char.upper()} != {char}]
    normalized = applied(spark, text.caseless, cased_chars)
    assert normalized == applied(
        spark, text.caseless, [char.casefold() for char in cased_chars]
    )
    assert len(set(normalized)) == len({char.casefold() for char in cased_chars})


def test_caseless_literals_match_caseless_columns(spark):
    for word in ["Weißglas", "ΟΔΟΣ οδος", "ıIİi", "ﬃ"]:
        assert applied(
            spark, lambda c: text.caseless(c) == text.caseless_literal(word), [word]
        )[0]


def test_decoding_drops_only_invalid_bytes(spark):
    rng = Random(1)
    alphabet = b"a\n\x80\xa0\xbd\xbf\xc0\xc3\xe0\xe2\xed\xef\xf0\x9f\xf4\xff"
    contents = [bytes(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(5000)]
    decoded = [content.decode(errors="ignore") for content in contents]
    expected = [content.replace("\N{REPLACEMENT CHARACTER}", "") for content in decoded]
    assert applied(spark, text.decoded, contents, "binary") == expected


def test_trim_and_regex_agree_on_whitespace(spark):
    chars = [chr(code_point) for code_point in range(0x3100)]
    is_trimmed = applied(spark, lambda value: text.trim_whitespace(value) == "", chars)
    assert is_trimmed == applied(spark, lambda value: value.rlike(r"(?U)\s"), chars)
    assert applied(spark, text.plain_form, [f"\tZOË{NO_BREAK_SPACE} Doe\n"]) == [
        "zoë doe"
    ]


def test_phrases_are_substrings_of_the_text(spark):
    assert applied(spark, text.phrases, ["Starter Kit: Big kit", ""]) == [
        ["starter", "kit", "big", "starter kit", "big kit"],
        [],
    ]


def test_regex_literal_matches_only_itself(spark):
    pattern = f"^{text.escape_regex(r'a.\E[')}$"
    assert applied(spark, lambda c: c.rlike(pattern), [r"a.\E[", r"ab\E["]) == [
        True,
        False,
    ]


def test_paths_sort_by_component(spark):
    paths = [
        "box-old/1.mail",
        "box/9.mail",
        "box/a/1.mail",
        "box.d/1.mail",
        "box",
        "Box/é",
    ]
    df = make_df(spark, "path string", [(path,) for path in paths])
    sorted_paths = [
        path for (path,) in collect_tuples(df.orderBy(text.path_sort_key("path")))
    ]
    assert sorted_paths == sorted(paths, key=lambda path: path.split("/"))


def test_from_epoch_returns_null_after_year_9999(spark):
    epochs = [0, dates.MAX_EPOCH_SECONDS, dates.MAX_EPOCH_SECONDS + 1, 2**63 - 1]
    timestamps = applied(
        spark, lambda value: dates.from_epoch(value).cast("string"), epochs, "bigint"
    )
    assert timestamps == [str(datetime(1970, 1, 1)), "9999-12-31 23:59:59", None, None]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    def make_mean_fn(count, scale):
        return lambda total: numbers.rounded_mean(total, lit(count), scale)

    assert applied(spark, make_mean_fn(2, 0), [5, -5, 7], "bigint") == [3.0, -3.0, 4.0]
    assert applied(spark, make_mean_fn(200, 2), [201], "bigint") == [1.01]
    assert applied(spark, make_mean_fn(0, 0), [1], "bigint") == [None]
