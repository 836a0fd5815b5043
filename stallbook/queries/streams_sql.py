"""DuckDB SQL for the streaming queries' results once all input has been processed."""

from stallbook.queries.mail_sql import PARSED_MAIL_CTES
from stallbook.queries.shared_sql import (
    ACCEPTED_EVENTS,
    CATEGORY,
    CLEAN_ITEM,
    PATH_ORDER,
    TRADE_COLUMNS,
    labelled,
)

_ACCEPTED_SALES = f"(FROM ({ACCEPTED_EVENTS}) WHERE kind = 'sale')"

MAIL_STREAM = f"""
    WITH {PARSED_MAIL_CTES},
    firsts AS (
        FROM usable
        QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY file_mtime, {PATH_ORDER}) = 1)
    SELECT mail_id, file_path, {TRADE_COLUMNS} FROM ({labelled("firsts")})"""

STREAM_CUSTOMER_TOTALS = f"""
    SELECT name, coalesce(sum(amount), 0)::BIGINT AS total_spent, count(amount) AS total_purchases,
           count(event_id) AS streamed_purchases, max(sale_date) AS last_sale
    FROM (SELECT customer AS name, amount, sale_date, event_id FROM {_ACCEPTED_SALES}
          UNION ALL
          SELECT name, amount, sale_date, NULL
          FROM shop_customers c LEFT JOIN shop_sales ON customer_id = c.id)
    GROUP BY name"""

STREAM_CATEGORY_MARGIN = f"""
    WITH accepted AS ({ACCEPTED_EVENTS})
    SELECT strftime(sale_date, '%Y-%m') AS "month", {CATEGORY} AS category,
           count(*) FILTER (kind = 'sale') AS sales,
           count(*) FILTER (kind = 'purchase') AS purchases,
           sum(if(kind = 'sale', amount, 0))::BIGINT AS sales_credits,
           sum(if(kind = 'sale', 0, amount))::BIGINT AS purchase_credits,
           sales_credits - purchase_credits AS margin
    FROM ({labelled("accepted")}) GROUP BY 1, 2"""

STREAM_RESTOCK_WINDOWS = f"""
    SELECT window_start, vendor, item, count(*) AS sold, sum(amount)::BIGINT AS credits,
           max(sale_date) AS last_sold
    FROM (SELECT sale_date::DATE - unnest(range(7))::INT AS window_start, vendor,
                 {CLEAN_ITEM} AS item, amount, sale_date
          FROM {_ACCEPTED_SALES})
    GROUP BY 1, 2, 3 HAVING sold >= 2"""

STREAM_SHOPPING_VISITS = f"""
    SELECT customer, vendor, min(sale_date) AS visit_start, max(sale_date) AS visit_end,
           count(*) AS sales, sum(amount)::BIGINT AS credits
    FROM (SELECT *, count(*) FILTER (sale_date >= previous + INTERVAL 30 MINUTE)
                        OVER (PARTITION BY customer, vendor ORDER BY sale_date) AS visit
          FROM (SELECT *, lag(sale_date) OVER (PARTITION BY customer, vendor ORDER BY sale_date)
                              AS previous
                FROM {_ACCEPTED_SALES}))
    GROUP BY customer, vendor, visit"""
