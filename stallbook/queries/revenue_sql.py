"""DuckDB SQL equivalents of the revenue queries."""

from stallbook.queries.shared_sql import CATEGORY, LAST_12_MONTHS, PROFESSION


def _revenue_by(label: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY revenue DESC, {label})::INT AS "position"
    FROM (SELECT coalesce({label}, 'Uncategorized') AS {label},
                 sum(amount)::BIGINT AS revenue, count(*) AS orders
          FROM shop_sales GROUP BY 1)"""


CATEGORY_REVENUE = _revenue_by("category")
PROFESSION_REVENUE = _revenue_by("profession")

YEARLY_TOTALS = """
    SELECT strftime(sale_date, '%Y') AS "year", sum(amount)::BIGINT AS total_amount,
           count(*) AS total_sales
    FROM shop_sales GROUP BY 1"""

YEARLY_CREDITS = """
    SELECT strftime(sale_date, '%Y') AS "year", sum(amount)::BIGINT AS total_credits
    FROM (SELECT 'sale' AS kind, sale_date, amount FROM shop_sales
          UNION ALL SELECT 'purchase', sale_date, amount FROM shop_purchases)
    GROUP BY 1, kind"""

SALES_ROLLUP = f"""
    SELECT (3 - grouping(y) - grouping(p) - grouping(c))::INT AS depth,
           coalesce(y, '(all)') AS "year", coalesce(p, '(all)') AS profession,
           coalesce(c, '(all)') AS category, count(*) AS sales, sum(amount)::BIGINT AS credits,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT strftime(sale_date, '%Y') AS y, {PROFESSION} AS p, {CATEGORY} AS c,
                 amount, customer_id FROM shop_sales)
    GROUP BY ROLLUP (y, p, c) HAVING count(*) > 0"""

DAILY_CATEGORY_TREND = f"""
    WITH daily AS (
        SELECT {CATEGORY} AS category, sale_date::DATE AS sold_on, count(*) AS n,
               sum(amount) AS paid
        FROM shop_sales GROUP BY 1, 2),
    calendar AS (
        SELECT category, DATE '2024-10-15' + unnest(range(366))::INT AS "day"
        FROM (SELECT DISTINCT category FROM daily))
    SELECT calendar.category, "day",
           coalesce(sum(n) FILTER (sold_on = "day"), 0)::BIGINT AS sales,
           coalesce(sum(paid) FILTER (sold_on = "day"), 0)::BIGINT AS credits,
           coalesce(sum(n) FILTER (sold_on >= "day" - 6), 0)::BIGINT AS sales_7d,
           coalesce(sum(n), 0)::BIGINT AS sales_30d, coalesce(sum(paid), 0)::BIGINT AS credits_30d
    FROM calendar LEFT JOIN daily
      ON daily.category = calendar.category AND sold_on BETWEEN "day" - 29 AND "day"
    GROUP BY 1, 2"""

SALES_BY_LOCAL_HOUR = f"""
    SELECT *, sales / sum(sales) OVER (PARTITION BY profession) AS share
    FROM (SELECT {PROFESSION} AS profession, isodow(clock)::INT AS weekday,
                 hour(clock)::INT AS "hour", count(*) AS sales, sum(amount)::BIGINT AS credits
          FROM (SELECT *, timezone('America/New_York', timezone('UTC', sale_date)) AS clock
                FROM shop_sales WHERE sale_date::TIME <> TIME '00:00:00')
          GROUP BY 1, 2, 3)"""

ITEM_REVENUE_SHARE = f"""
    SELECT item, credits, "position", running_credits, running_credits / total AS running_share,
           CASE WHEN (running_credits - credits) * 100 < total * 80 THEN 'A'
                WHEN (running_credits - credits) * 100 < total * 95 THEN 'B' ELSE 'C' END AS tier
    FROM (SELECT *, row_number() OVER best_first AS "position", sum(credits) OVER () AS total,
                 (sum(credits) OVER best_first)::BIGINT AS running_credits
          FROM (SELECT item, sum(amount)::BIGINT AS credits FROM shop_sales
                WHERE {LAST_12_MONTHS} GROUP BY item HAVING credits > 0)
          WINDOW best_first AS (ORDER BY credits DESC, item))"""

REVENUE_BRIDGE = """
    WITH items AS (
        SELECT date_trunc('month', sale_date) AS first_day,
               coalesce(category, '(uncategorized)') AS category, item,
               count(*) AS sold, sum(amount) AS earned
        FROM shop_sales GROUP BY ALL),
    earlier AS (
        SELECT first_day + INTERVAL 1 MONTH AS first_day, category, item,
               sold AS prev_sold, earned AS prev_earned
        FROM items WHERE first_day < (SELECT max(first_day) FROM items)),
    paired AS (
        SELECT *, (sold - prev_sold) * prev_earned AS product,
               sign(product) * ((2 * abs(product) + prev_sold) // (2 * prev_sold)) AS volume
        FROM items FULL JOIN earlier USING (first_day, category, item))
    SELECT strftime(first_day, '%Y-%m') AS "month", category,
           coalesce(sum(prev_earned), 0)::BIGINT AS prev_credits,
           coalesce(sum(earned), 0)::BIGINT AS credits,
           coalesce(sum(volume), 0)::BIGINT AS volume_effect,
           coalesce(sum(earned - prev_earned - volume), 0)::BIGINT AS price_effect,
           coalesce(sum(earned) FILTER (prev_sold IS NULL), 0)::BIGINT AS new_effect,
           coalesce(-sum(prev_earned) FILTER (sold IS NULL), 0)::BIGINT AS dropped_effect
    FROM paired GROUP BY first_day, category"""
