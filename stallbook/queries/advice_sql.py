"""DuckDB reference SQL for the recommendation queries."""

from stallbook.queries.mail_sql import LOAD_CTES
from stallbook.queries.shared_sql import CATEGORY, mean

_BOOSTS = "(FROM shop_sales WHERE profession = 'Healer' AND category IN ('Boost', 'Boost Packs'))"
_GEAR = "(FROM shop_sales WHERE profession IN ('Armorer', 'Forger', 'salvage'))"
_RESTOCK_ORDER = "ORDER BY last_sold DESC, sold DESC, credits DESC, item"
_ITEM_METRICS = (
    "count(*) AS sold, sum(amount)::BIGINT AS credits, max(sale_date) AS last_sold"
)


def _restock_sql(sales: str, start_date: str, top_n: int) -> str:
    return f"""
    SELECT row_number() OVER ({_RESTOCK_ORDER})::INT AS "position", *
    FROM (SELECT item, {_ITEM_METRICS} FROM {sales}
          WHERE sale_date >= TIMESTAMP '{start_date}' GROUP BY item HAVING count(*) >= 2)
    QUALIFY "position" <= {top_n}"""


def _hot_categories_sql(sales: str, start_date: str, top_n: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY sales DESC, credits DESC, category)::INT AS "position", *,
           {mean("credits", "sales")} AS avg_price
    FROM (SELECT {CATEGORY} AS category, count(*) AS sales, sum(amount)::BIGINT AS credits
          FROM {sales} WHERE sale_date >= TIMESTAMP '{start_date}' GROUP BY 1)
    QUALIFY "position" <= {top_n}"""


def _trending_categories_sql(sales: str) -> str:
    return f"""
    SELECT *, last_month - prev_month AS delta,
           row_number() OVER (ORDER BY delta DESC, last_month DESC, category)::INT AS "position"
    FROM (SELECT {CATEGORY} AS category,
                 count(*) FILTER (strftime(sale_date, '%Y-%m') = '2025-09') AS last_month,
                 count(*) FILTER (strftime(sale_date, '%Y-%m') = '2025-08') AS prev_month
          FROM {sales} GROUP BY 1)
    WHERE last_month + prev_month > 0"""


def _recommendations_sql(sales: str, start_date: str, top_n: int) -> str:
    return f"""
    SELECT 'restock' AS section, * RENAME (item AS name) FROM ({_restock_sql(sales, start_date, top_n)})
    UNION ALL BY NAME
    SELECT 'hot' AS section, * RENAME (category AS name, sales AS sold)
    FROM ({_hot_categories_sql(sales, start_date, top_n)})
    UNION ALL BY NAME
    SELECT 'trending' AS section, * RENAME (category AS name, last_month AS sold)
    FROM ({_trending_categories_sql(sales)})"""


DIMENSION_FILTER = f"SELECT * FROM {_BOOSTS}"
LOOKBACK_FILTER = "SELECT * FROM shop_sales WHERE sale_date >= TIMESTAMP '2025-09-15'"
RESTOCK_ITEMS = _restock_sql(_BOOSTS, "2025-09-15", 20)
HOT_CATEGORIES = _hot_categories_sql(_GEAR, "2025-09-15", 20)
TRENDING_CATEGORIES = _trending_categories_sql(_GEAR)
RECOMMENDATIONS = _recommendations_sql("shop_sales", "2025-09-15", 20)

RESTOCK_BY_VENDOR = f"""
    SELECT vendor, row_number() OVER (PARTITION BY vendor {_RESTOCK_ORDER})::INT AS "position",
           item, sold, credits, last_sold
    FROM (SELECT vendor, item, {_ITEM_METRICS} FROM ({LOOKBACK_FILTER})
          GROUP BY vendor, item HAVING count(*) >= 2)
    QUALIFY "position" <= 20"""

STALLED_ITEMS = f"""
    SELECT vendor, item, count(*) / 6 AS usual, {mean("sum(amount)", "6")} AS missed_credits,
           max(sale_date) AS last_sold
    FROM shop_sales ANTI JOIN ({LOOKBACK_FILTER}) USING (vendor, item)
    WHERE sale_date >= DATE '2025-09-15' - 180
    GROUP BY vendor, item HAVING count(*) >= 6"""

INGEST_AND_RECOMMEND = f"""
    WITH {LOAD_CTES},
    chosen AS MATERIALIZED (
        FROM (FROM kept_sales UNION ALL BY NAME FROM stored)
        WHERE profession IN ('Healer', 'Breeder'))
    {_recommendations_sql("chosen", "2025-07-17", 30)}"""

RESTOCK_BACKTEST = """
    WITH days AS (SELECT DISTINCT sale_date::DATE AS as_of FROM shop_sales),
    candidates AS (
        SELECT as_of, item, count(*) AS sold, sum(amount)::BIGINT AS credits,
               max(sale_date) AS last_sold
        FROM days JOIN shop_sales ON sale_date >= as_of - 30 AND sale_date < as_of
        GROUP BY ALL HAVING sold >= 2),
    lists AS (
        SELECT as_of, ranking, row_number() OVER (
                   PARTITION BY as_of, ranking
                   ORDER BY if(ranking = 'recent', last_sold, NULL) DESC, sold DESC, credits DESC,
                            item)::INT AS "position",
               item, sold, credits, last_sold
        FROM candidates, (VALUES ('recent'), ('frequent')) rankings(ranking)
        QUALIFY "position" <= 20),
    next_week AS (
        SELECT as_of, item, count(*) AS next_sold, sum(amount)::BIGINT AS next_credits,
               count(*) / sum(count(*)) OVER (PARTITION BY as_of) AS next_share
        FROM days JOIN shop_sales ON sale_date >= as_of AND sale_date < as_of + 7
        GROUP BY as_of, item)
    SELECT lists.*, coalesce(next_sold, 0) AS next_sold, coalesce(next_credits, 0) AS next_credits,
           coalesce(next_share, 0) AS next_share
    FROM lists LEFT JOIN next_week USING (as_of, item)"""
