"""Mixing sources to target sizes by entropy balancing.

Based on Hainmueller, "Entropy balancing for causal effects" (2012). The sampling rates minimise the
relative entropy from sampling every document once, subject to each source's target word count. They
are exponentially tilted, ``min(cap, exp(multiplier * x))``, where ``x`` is a power of the document's
size. Newton's method solves the convex dual for each source's multiplier. Sources and multipliers
stay in DataFrames, and everything runs in Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    shiftrightunsigned,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    join_results,
    join_by_key,
    key_columns,
    settle,
    materialize_with_metrics,
    text_or_empty,
)
from stallbook.operators.ordering import with_running_totals
from stallbook.sources.scratch import materialize_with_count

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100
_DOCS_PER_BUCKET = 256


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("sources", lit(1))
    ranked = with_running_totals(sources, ["sources"], [asc_nulls_last("source")])
    weight_index = ((col("running_sources") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit([*map(float, weights)]), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    size_power: float = 0.25,
) -> DataFrame:
    """Add the word counts ``size``, ``source_size`` and ``target``, plus ``rate`` and ``copies``.

    A budget of ``volume`` times the total word count is split across sources by ``weights``. Each
    document is sampled at most ``max_copies`` times, and a source's shortfall is redistributed to
    the others by weight. Null is treated as a regular source. Sources with no weight or no words
    contribute nothing.

    With a ``size_power`` of 1, entropy is measured over documents, so long ones absorb most of the
    adjustment. With 0 it is measured over words, and each source has a uniform rate. Rounding is
    deterministic: it depends only on ids, texts and sources, breaks ties by hash, and gives
    duplicate rows the same number of copies.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError("The volume can't be negative, and one copy must be allowed.")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    unique_docs = settle(
        docs.select(*key_columns(), "source", word_count)
        .groupBy(*DOC_KEY, "source")
        .agg(F.max("size").alias("size"), F.sum("size").alias("words"))
    ).withColumn("x", F.pow(greatest("size", lit(1)), size_power))

    # Documents with the same source and size share a rate, so the solver iterates over these strata.
    strata, _ = materialize_with_count(
        unique_docs.groupBy("source", "x").agg(
            F.sum("words").alias("words"), count("*").alias("units")
        )
    )
    sources = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        ceil(F.sum("units") / _DOCS_PER_BUCKET).alias("lanes"),
        F.min("x").alias("least_x"),
        F.max("x").alias("most_x"),
        try_divide(F.sum(col("words") * col("x")), F.sum("words")).alias("mean_x"),
    )
    sources = _with_targets(
        _join_by_source(sources, weights, "left"), volume, max_copies
    )
    sources = _join_by_source(
        sources, _solve_multipliers(strata, sources, max_copies), "left"
    )

    doc_rates = _join_by_source(unique_docs, settle(sources)).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return join_results(docs, _round_rates_to_copies(doc_rates), also_by=["source"])


def resample_documents(
    docs: DataFrame, weights: DataFrame, **options: float
) -> DataFrame:
    """Emit each row of ``docs``, unchanged, once per copy assigned by :func:`plan_mix`."""
    rows = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    mix_plan = plan_mix(rows, weights, **options)
    return mix_plan.select(inline(array_repeat("row", col("copies"))))


def _join_by_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return join_by_key(df, sources, how, ["source"])


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add ``target``: the source's weight times a common scale factor, capped at its capacity.

    Each candidate factor assumes that the sources that saturate first are at capacity and the others
    split the remaining budget. No candidate exceeds the true factor and one equals it, so the
    maximum is used.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_copies)
    sources, metrics = materialize_with_metrics(
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0))),
        words=zeroifnull(F.sum("source_size")),
    )
    weighted_sources = sources.filter(weight > 0).withColumn("supply", capacity)
    running_totals = with_running_totals(
        weighted_sources, ["supply", "weight"], [capacity / weight, "source"]
    )
    remaining_budget = volume * metrics["words"] - (col("running_supply") - capacity)
    remaining_weight = col("total_weight") - col("running_weight") + weight
    scale = running_totals.agg(
        zeroifnull(F.max(remaining_budget / remaining_weight))
    ).first()[0]
    return sources.withColumn("target", least(capacity, weight * scale))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("multiplier") * col("x")), lit(float(max_copies)))
    return when(col("multiplier").isNotNull(), capped_rate).otherwise(0.0)


def _solve_multipliers(
    strata: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise the dual, whose gradient is each source's expected word count minus its target.

    The Hessian is diagonal, so one aggregation computes the Newton step for every source. The cap
    makes the gradient non-smooth, so a step that would leave the bracket falls back to bisection.
    """
    multiplier = col("multiplier")
    target = col("target")
    excess = col("excess")
    log_ratio = log(target / col("source_size"))
    bounds = log_ratio / col("least_x"), log_ratio / col("most_x")
    is_saturated = target >= col("source_size") * max_copies
    state = sources.filter(target > 0).select(
        "source",
        "target",
        when(is_saturated, float("inf"))
        .otherwise(log_ratio / col("mean_x"))
        .alias("multiplier"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )

    expected_words = col("words") * _sampling_rate(max_copies)
    gradient = (F.sum(expected_words) - target).alias("excess")
    hessian = F.sum(
        when(_sampling_rate(max_copies) < max_copies, expected_words * col("x"))
    ).alias("slope")
    has_converged = F.abs(excess) <= _TOLERANCE * target
    low = when(excess < 0, multiplier).otherwise(col("low"))
    high = when(excess > 0, multiplier).otherwise(col("high"))
    newton = multiplier - try_divide(excess, col("slope"))
    next_multiplier = when(has_converged, multiplier).when(
        (low < newton) & (newton < high), newton
    )
    updates = {
        "multiplier": next_multiplier.otherwise((low + high) / 2),
        "low": low,
        "high": high,
    }

    for _ in range(_MAX_ITERATIONS):
        derivatives = (
            _join_by_source(strata, state)
            .groupBy(*state.columns)
            .agg(gradient, hessian)
        )
        next_state, metrics = materialize_with_metrics(
            derivatives.withColumns(updates), open=count_if(~has_converged)
        )
        if not metrics["open"]:
            return next_state.select("source", "multiplier")
        state = next_state.select(*state.columns)
    raise ArithmeticError(
        f"The sampling rates didn't converge in {_MAX_ITERATIONS} steps."
    )


def _round_rates_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Round each rate up or down to ``copies``, keeping word totals close to their targets.

    Each source is hashed into buckets of a few hundred documents, regardless of its size.
    """
    source_columns = ["source", "source_size", "target"]
    bucket = pmod(xxhash64(*DOC_KEY), col("lanes")).alias("lane")
    uniform_draw = (
        shiftrightunsigned(xxhash64(*DOC_KEY, lit(1)), 11) / 2.0**53
    ).alias("draw")
    members = collect_list(struct("words", uniform_draw, *DOC_KEY, "size", "rate"))
    buckets = doc_rates.groupBy(*source_columns, bucket).agg(
        sort_array(members, asc=False).alias("members"),
        F.sum(col("rate") % 1 * col("words")).alias("need"),
        F.sum(signum(col("rate") % 1) * col("words")).alias("supply"),
    )
    initial_state = struct(
        lit(0.0).alias("owed"),
        "need",
        "supply",
        array().cast("array<int>").alias("copies"),
    )
    buckets = buckets.withColumn(
        "copies", aggregate("members", initial_state, _rounding_step)["copies"]
    )
    exploded = buckets.select(*source_columns, inline(arrays_zip("members", "copies")))
    return exploded.select(*source_columns, "members.*", "copies").drop("words", "draw")


def _rounding_step(state: Column, member: Column) -> Column:
    """Round one document's rate and carry the error forward. Documents are processed longest first.

    The hash-based draw picks the direction, unless one direction would leave an error that the rest
    of the bucket can't offset.
    """
    fraction, words = member.rate % 1, member.words
    residual = state.owed + fraction * words
    remaining_capacity = state.supply - signum(fraction) * words
    overshoot, shortfall = (
        greatest(gap, lit(0.0))
        for gap in (words - state.need, state.need - remaining_capacity)
    )
    round_up = (fraction > 0) & when(
        overshoot == shortfall, residual > member.draw * words
    ).otherwise(overshoot < shortfall)
    extra_copy = round_up.cast("int")
    return struct(
        (residual - extra_copy * words).alias("owed"),
        (state.need - extra_copy * words).alias("need"),
        remaining_capacity.alias("supply"),
        array_append(state.copies, floor(member.rate).cast("int") + extra_copy).alias(
            "copies"
        ),
    )
