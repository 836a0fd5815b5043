"""Cluster spelling variants and typos of item names into families with one canonical name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    left,
    lit,
    min_by,
    right,
    sequence,
    stack,
    struct,
    xxhash64,
)

from stallbook.functions.text import plain_form
from stallbook.operators.components import connected_components
from stallbook.operators.frames import force_repartition, skew_safe_join, with_new_ids
from stallbook.sources.scratch import materialize


def item_name_families(sales: DataFrame) -> DataFrame:
    """Cluster item names transitively by edit distance 1, after normalizing case and spacing."""
    items = materialize(
        sales.groupBy("item")
        .agg(count("*").alias("sold"))
        .withColumn("node", plain_form("item"))
    )
    names = items.select("node").distinct()
    names = materialize(with_new_ids(names, "name_id", ["node"], above=0))
    components = connected_components(_one_edit_links(names))

    members = items.join(names, "node").join(
        components.toDF("name_id", "family"), "name_id", "left"
    )
    members = members.select(
        "item", "sold", coalesce("family", "name_id").alias("family")
    )
    members = materialize(members)
    families = members.groupBy("family").agg(
        min_by("item", struct(-col("sold"), "item")).alias("main_name"),
        count("*").alias("family_size"),
        F.sum("sold").alias("family_sold"),
    )
    return skew_safe_join(members, families, ["family"]).drop("family")


def _one_edit_links(names: DataFrame) -> DataFrame:
    """Build edges connecting exactly the names within one insertion, deletion or substitution.

    Names are bucketed by the prefix and suffix around a wildcard, which represents an existing or
    inserted character. Names in a bucket are all one edit apart, so linking each to the lowest id
    is enough, and bucket size is bounded by the size of the alphabet.
    """
    text, wildcard_pos = col("node"), col("blank")
    prefix = left(text, wildcard_pos)
    suffix = right(text, col("length") - wildcard_pos - 1)
    wildcards = _candidate_edit_ranges(names).withColumn(
        "blank", explode(sequence("first", "last"))
    )
    blocking_keys = wildcards.select(
        "name_id",
        xxhash64(prefix, suffix).alias("key"),
        xxhash64(suffix, wildcard_pos, prefix).alias("check"),
    )
    return blocking_keys.select(
        "name_id", F.min("name_id").over(Window.partitionBy("key", "check"))
    )


def _candidate_edit_ranges(names: DataFrame) -> DataFrame:
    """Find wildcard positions, ``first`` to ``last`` per ``length``, that may match another name.

    A single edit leaves one half of the text unchanged. If no other name shares that half, the
    opposite half needs no wildcards, which prunes nearly all the work on long names.
    """
    text, length = col("node"), col("length")
    middle = (length / 2).cast("int")
    stacked_halves = stack(
        lit(2),
        *(lit(0), middle - 1, right(text, length - middle)),
        *(middle, length - 1, left(text, middle)),
    )
    halves = (
        names.withColumn("length", explode(array(F.length(text), F.length(text) + 1)))
        .select("*", stacked_halves.alias("first", "last", "intact"))
        .filter(col("first") <= col("last"))
        .withColumn("intact", xxhash64("length", "first", "intact"))
    )
    shared_halves = halves.groupBy("intact").count().filter(col("count") > 1)
    return force_repartition(
        skew_safe_join(halves, shared_halves, ["intact"], "semi"), "name_id"
    )
