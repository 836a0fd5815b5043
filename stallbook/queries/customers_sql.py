"""DuckDB SQL equivalents of the customer queries."""

from stallbook.queries.shared_sql import ACCEPTED_EVENTS, mean, normalize_text

# The merged customer table. New customers' ids are omitted because a load may assign any values.
MERGED_CUSTOMERS = f"""
    SELECT name, id AS stored_id, id IS NULL AS is_new
    FROM shop_customers FULL JOIN (
        SELECT DISTINCT customer AS name FROM ({ACCEPTED_EVENTS}) WHERE kind = 'sale'
    ) USING (name)"""

CUSTOMER_TOTALS = """
    SELECT c.id, name, coalesce(sum(amount), 0)::BIGINT AS total_spent,
           count(amount) AS total_purchases
    FROM shop_customers c LEFT JOIN shop_sales ON customer_id = c.id GROUP BY c.id, name"""

CUSTOMER_KPIS = f"""
    SELECT name, total_spent AS lifetime_spent, total_purchases AS purchases, first_purchase,
           last_purchase, {mean("total_spent", "total_purchases", 2)} AS avg_ticket
    FROM ({CUSTOMER_TOTALS}) JOIN (
        SELECT customer_id AS id, min(sale_date)::DATE AS first_purchase,
               max(sale_date)::DATE AS last_purchase
        FROM shop_sales GROUP BY 1) USING (id)"""

CUSTOMER_ALIASES = f"""
    SELECT id, name, first(name) OVER members AS main_name, count(*) OVER members AS aliases,
           (sum(total_purchases) OVER members)::BIGINT AS group_purchases,
           (sum(total_spent) OVER members)::BIGINT AS group_spent
    FROM ({CUSTOMER_TOTALS})
    WINDOW members AS (PARTITION BY {normalize_text("name")} ORDER BY total_purchases DESC, name
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY aliases > 1"""

CUSTOMER_COHORTS = """
    WITH joined AS (
        SELECT customer_id, date_trunc('month', min(sale_date)) AS start,
               count(*) OVER (PARTITION BY start) AS cohort_size
        FROM shop_sales GROUP BY customer_id)
    SELECT strftime(start, '%Y-%m') AS cohort,
           date_diff('month', start, sale_date)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, sum(amount)::BIGINT AS credits,
           active_customers / cohort_size AS retention
    FROM shop_sales JOIN joined USING (customer_id) GROUP BY 1, 2, 3"""


def _rfm_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_RFM = f"""
    SELECT *, {_rfm_score_sql("recency_days DESC")} AS r_score, {_rfm_score_sql("orders")} AS f_score,
           {_rfm_score_sql("credits")} AS m_score
    FROM (SELECT customer_id, (DATE '2025-10-15' - max(sale_date)::DATE)::INT AS recency_days,
                 count(*) AS orders, sum(amount)::BIGINT AS credits
          FROM shop_sales GROUP BY customer_id)"""
