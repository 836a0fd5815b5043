"""Small test corpora. All text is synthetic."""

import random
import zlib

import duckdb

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = {
    "north": "ka ri to mu sen dal ör vik ny fjo ste lu".split(),
    "south": "pa chi ño que bel sa mí zo gua ex ble ia".split(),
}
_STOPWORDS = {
    "north": "og i en til av som".split(),
    "south": "el de la y por con".split(),
}


def generate_prose(seed, words=120, lang="north"):
    """Generate sentences from the stopwords and syllables of a synthetic language."""
    rng, tokens = random.Random(f"{lang}{seed}"), []
    for index in range(words):
        if rng.random() < 0.35:
            word = rng.choice(_STOPWORDS[lang])
        else:
            word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        tokens.append(
            word.capitalize() if index % 11 == 0 else word + "." * (index % 11 == 10)
        )
    return " ".join(tokens)


def documents(spark, rows):
    """Build a documents DataFrame. Bare texts use their index as id; missing fields get defaults."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    padded_rows = [(*row, *("north", "web")[len(row) - 2 :]) for row in rows]
    return make_df(spark, DOCUMENTS_SCHEMA, padded_rows).coalesce(2)


def edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and ids."""
    return [
        (1, generate_prose(1), "north", "web"),
        (1, generate_prose(1), "north", "web"),
        (1, generate_prose(2), "north", "books"),
        (2, generate_prose(1), None, None),
        (None, generate_prose(3, lang="south"), "south", "web"),
        (None, generate_prose(4, lang="south"), "south", None),
        (None, None, None, None),
        (3, None, "north", "web"),
        (4, "", "north", ""),
        (5, " \t\r\n\x0b\x0c", "south", "web"),
        (6, "\x00 12 😀   漢字", "south", "wéb"),
        (7, generate_prose(5, words=30_000), "north", "books"),
        (8, "x" * 150_000, "north", "books"),
        (-(2**63), "one", "north", "web"),
        (2**63 - 1, "two words", "south", "web"),
    ]


def run_sql_on_documents(folder, statement):
    """Run a DuckDB statement on a folder's documents and return the column names and rows."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    result = connection.execute(statement)
    return [column[0] for column in result.description], result.fetchall()
