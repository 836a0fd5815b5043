"""Forecast daily sales per category as recent level * seasonal factor * weekday factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    when,
)

from stallbook.functions.labels import category_or_placeholder
from stallbook.functions.numbers import sum_or_zero
from stallbook.operators.filters import filter_by_date_range
from stallbook.operators.frames import union_all
from stallbook.sources.scratch import materialize

# The level is a four-week mean. A year is treated as 52 weeks so that weekdays align.
LEVEL_WINDOW_DAYS = 28
YEAR_DAYS = 364

# Pseudocount added to both sides of the seasonal ratio, shrinking it toward 1 for small categories.
SEASONAL_SMOOTHING = 200
MAX_SEASONAL_FACTOR = 2.0

# Days above this multiple of the median are replaced by the median, so bulk orders set no trend.
SPIKE_FACTOR = 6


def forecast_demand(sales: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Forecast daily sales per category from ``start`` onward, using only earlier sales.

    The seasonal factor compares the weeks around the forecast day with the four weeks before
    ``start``, both in prior years, so it also captures growth. All categories share the same
    weekday factors.
    """
    if not 1 <= weeks <= 24:
        raise ValueError(f"A forecast covers 1 to 24 weeks, not {weeks}.")
    horizon = weeks * 7
    half_window = LEVEL_WINDOW_DAYS // 2
    min_offset = -LEVEL_WINDOW_DAYS
    max_offset = horizon + half_window - 1

    history = materialize(_daily_sales(filter_by_date_range(sales, before=start)))
    aligned = _align_seasonal_history(history, start, min_offset, max_offset)
    offsets = explode(sequence(lit(min_offset), lit(max_offset))).alias("offset")
    is_current_year = col("years_back") == 0
    daily_totals = (
        union_all(
            [history.select("category").distinct().select("category", offsets), aligned]
        )
        .groupBy("category", "offset")
        .agg(
            sum_or_zero(when(is_current_year, col("sold"))).alias("now"),
            sum_or_zero(when(~is_current_year, col("sold"))).alias("then"),
        )
    )

    window = Window.partitionBy("category")
    level = F.sum("now").over(window) / LEVEL_WINDOW_DAYS
    base_sum = F.sum(when(col("offset") < 0, col("then"))).over(window)
    rolling_sum = F.sum("then").over(
        window.orderBy("offset").rowsBetween(-half_window, half_window - 1)
    )
    seasonality = (rolling_sum + SEASONAL_SMOOTHING) / (base_sum + SEASONAL_SMOOTHING)
    seasonality = least(
        greatest(seasonality, lit(1 / MAX_SEASONAL_FACTOR)), lit(MAX_SEASONAL_FACTOR)
    )
    weekday_factor = get(lit(_weekday_factors(aligned)), pmod("offset", 7))
    return (
        daily_totals.withColumn("forecast", level * seasonality * weekday_factor)
        .filter(col("offset").between(0, horizon - 1))
        .select(
            "category", date_add(lit(start), col("offset")).alias("day"), "forecast"
        )
    )


def backtest(sales: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return the forecast with ``actual`` sales and a ``baseline`` that repeats the last week."""
    date_range = start - timedelta(weeks=1), start + timedelta(weeks=weeks)
    observed = _daily_sales(filter_by_date_range(sales, *date_range))
    last_week = observed.toDF("category", "same_weekday", "baseline")
    baseline_day = date_add(lit(start), datediff("day", lit(start)) % 7 - 7)
    return (
        forecast_demand(sales, start, weeks)
        .withColumn("same_weekday", baseline_day)
        .join(observed.toDF("category", "day", "actual"), ["category", "day"], "left")
        .join(last_week, ["category", "same_weekday"], "left")
        .fillna(0, ["actual", "baseline"])
        .select("category", "day", "actual", "baseline", "forecast")
    )


def _daily_sales(sales: DataFrame) -> DataFrame:
    grouped = sales.groupBy(
        category_or_placeholder(), to_date("sale_date").alias("day")
    )
    return grouped.agg(F.count("*").alias("sold"))


def _align_seasonal_history(
    history: DataFrame, start: date, min_offset: int, max_offset: int
) -> DataFrame:
    """Index each year's days near ``start`` by ``years_back`` and ``offset``, replacing spikes.

    A prior year is excluded if the category's first sale falls inside its window, because the
    launch would look like strong seasonality.
    """
    sold = col("sold")
    days_since_start = datediff("day", lit(start))
    offset = pmod(days_since_start - min_offset, YEAR_DAYS) + min_offset
    median = F.median("sold").over(Window.partitionBy("category", "years_back"))
    return (
        history.withColumns(
            {"offset": offset, "years_back": (offset - days_since_start) / YEAR_DAYS}
        )
        .withColumn(
            "age", datediff("day", F.min("day").over(Window.partitionBy("category")))
        )
        .filter(col("offset") <= max_offset)
        .filter((col("years_back") == 0) | (col("age") >= col("offset") - min_offset))
        .withColumn("sold", when(sold > median * SPIKE_FACTOR, median).otherwise(sold))
    )


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return the seven weekday factors, from ``start``'s weekday on, scaled to a mean of 1."""
    sales_by_weekday = dict(history.groupBy(pmod("offset", 7)).sum("sold").collect())
    smoothed = [
        sales_by_weekday.get(weekday, 0) + SEASONAL_SMOOTHING / 7
        for weekday in range(7)
    ]
    return [7 * count / sum(smoothed) for count in smoothed]
