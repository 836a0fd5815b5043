import zlib

from pyspark.sql.functions import col, lit, md5

from stallbook.llm.documents import DOC_KEY, join_results, key_columns
from tests.llm.corpora import documents
from tests.support import to_multiset


def test_join_distinguishes_texts_with_same_id_and_crc32(spark):
    texts = ("plumless", "buckeroo")
    assert len({zlib.crc32(text.encode()) for text in texts}) == 1
    rows = [(doc_id, text) for doc_id in (None, 7) for text in texts]
    docs = documents(spark, rows)
    joined_df = join_results(
        docs, docs.select(*key_columns(), col("text").alias("echo"))
    )
    assert to_multiset(joined_df, "doc_id", "text", "echo") == to_multiset(
        [(*row, row[1]) for row in rows]
    )


def test_keys_do_not_collide_for_many_texts_with_null_ids(spark):
    docs = spark.range(500_000).select(
        lit(None).alias("doc_id"), md5(col("id").cast("string")).alias("text")
    )
    assert docs.select(*key_columns()).dropDuplicates(list(DOC_KEY)).count() == 500_000
