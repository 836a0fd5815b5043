"""DuckDB SQL equivalents of the report queries."""

from stallbook.queries.shared_sql import CATEGORY, LAST_12_MONTHS, PROFESSION, mean

_STARTS = {
    "Last 12 Months": "2024-10-15",
    "Year-To-Date": "2025-01-01",
    "All History": None,
}


def _start_date_filter(start: str | None) -> str:
    return f"sale_date >= TIMESTAMP '{start}'" if start else "true"


def _sales_overall(date_filter: str) -> str:
    return f"""
    SELECT coalesce(sum(amount), 0)::BIGINT AS total_revenue, count(*) AS total_sales,
           coalesce({mean("sum(amount)", "count(*)")}, 0) AS avg_sale,
           coalesce(max(amount), 0) AS max_sale, count(DISTINCT item) AS distinct_items,
           count(DISTINCT customer_id) AS distinct_customers
    FROM shop_sales WHERE {date_filter}"""


def _purchases_overall(date_filter: str) -> str:
    return f"""
    SELECT coalesce(sum(amount), 0)::BIGINT AS total_spent, count(*) AS total_purchases,
           coalesce({mean("sum(amount)", "count(*)")}, 0) AS avg_purchase,
           count(DISTINCT vendor) AS distinct_vendors
    FROM shop_purchases WHERE {date_filter}"""


def _combined_overall(date_filter: str) -> str:
    return f"({_sales_overall(date_filter)}) POSITIONAL JOIN ({_purchases_overall(date_filter)})"


def _monthly_totals(trades: str, date_filter: str) -> str:
    return f"""
    SELECT strftime(sale_date, '%Y-%m') AS "month", count(*) AS {trades},
           sum(amount)::BIGINT AS credits
    FROM shop_{trades} WHERE {date_filter} GROUP BY 1"""


def _totals_by_label(trades: str, label: str, label_expr: str, date_filter: str) -> str:
    return f"""
    SELECT *, {mean("credits", trades)} AS avg_price,
           row_number() OVER (ORDER BY credits DESC, {trades} DESC, {label})::INT AS "position"
    FROM (SELECT {label_expr} AS {label}, count(*) AS {trades}, sum(amount)::BIGINT AS credits
          FROM shop_{trades} WHERE {date_filter} GROUP BY 1)"""


def _top_ten(columns: str, source: str, order: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {order})::INT AS "position", *
    FROM (SELECT {columns} FROM {source} GROUP BY 1)
    QUALIFY "position" <= 10"""


def _sections(date_filter: str) -> dict[str, str]:
    sales_source = f"shop_sales WHERE {date_filter}"
    credits_expr = "sum(amount)::BIGINT AS credits"
    customer_source = (
        f"shop_sales JOIN shop_customers c ON c.id = customer_id WHERE {date_filter}"
    )
    customer_columns = f"""name AS customer, {credits_expr}, count(*) AS orders,
        min(sale_date) AS "first", max(sale_date) AS "last" """
    return {
        "summary_kpis": f"""
            SELECT total_revenue, total_spent, total_revenue - total_spent AS gross_margin,
                   total_sales, avg_sale, avg_purchase, distinct_items, distinct_customers,
                   distinct_vendors
            FROM {_combined_overall(date_filter)}""",
        "monthly_sales_mom": f"""
            SELECT *, sales - prev_sales AS mom_sales_delta,
                   credits - prev_credits AS mom_credits_delta
            FROM (SELECT *, coalesce(max(sales) OVER month_before, 0) AS prev_sales,
                         coalesce(max(credits) OVER month_before, 0) AS prev_credits
                  FROM ({_monthly_totals("sales", date_filter)})
                  WINDOW month_before AS (ORDER BY "month"[:4]::INT * 12 + "month"[6:]::INT
                                          RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING))""",
        "sales_by_category": _totals_by_label(
            "sales", "category", CATEGORY, date_filter
        ),
        "sales_by_profession": _totals_by_label(
            "sales", "profession", PROFESSION, date_filter
        ),
        "top_items_by_quantity": _top_ten(
            f"item, count(*) AS sold, {credits_expr}, max(sale_date) AS last_sold",
            sales_source,
            "sold DESC, credits DESC, item",
        ),
        "top_items_by_credits": _top_ten(
            f"item, {credits_expr}, count(*) AS sold, max(sale_date) AS last_sold",
            sales_source,
            "credits DESC, sold DESC, item",
        ),
        "top_vendors": _top_ten(
            f"vendor, {credits_expr}, count(*) AS sales",
            sales_source,
            "credits DESC, sales DESC, vendor",
        ),
        "monthly_purchases": _monthly_totals("purchases", date_filter),
        "purchases_by_category": _totals_by_label(
            "purchases", "category", CATEGORY, date_filter
        ),
        "top_purchase_vendors": _top_ten(
            f"vendor, {credits_expr}, count(*) AS purchases",
            f"shop_purchases WHERE {date_filter}",
            "credits DESC, purchases DESC, vendor",
        ),
        "category_margin": f"""
            SELECT category, sum(earned)::BIGINT AS sales_credits,
                   sum(paid)::BIGINT AS purchase_credits, sum(earned - paid)::BIGINT AS margin,
                   row_number() OVER (ORDER BY margin DESC, sales_credits DESC, category)::INT
                       AS "position"
            FROM (SELECT {CATEGORY} AS category, amount AS earned, 0 AS paid FROM {sales_source}
                  UNION ALL SELECT {CATEGORY}, 0, amount FROM shop_purchases WHERE {date_filter})
            GROUP BY category""",
        "customer_summary": f"""
            SELECT count(*) AS active_customers, count(*) FILTER (is_new) AS new_customers,
                   count(*) FILTER (orders > 1) AS returning_customers_lifetime,
                   round_even(1000 * returning_customers_lifetime / greatest(count(*), 1), 0) / 10
                       AS repeat_rate,
                   {mean("sum(spent)", "count(*)", 2)} AS avg_spend_per_customer
            FROM (SELECT bool_and({date_filter}) AS is_new, count(*) AS orders,
                         sum(amount) FILTER ({date_filter}) AS spent
                  FROM shop_sales GROUP BY customer_id HAVING bool_or({date_filter}))""",
        "top_customers_by_spend": _top_ten(
            customer_columns, customer_source, "credits DESC, orders DESC, customer"
        ),
        "top_customers_by_orders": _top_ten(
            customer_columns, customer_source, "orders DESC, credits DESC, customer"
        ),
    }


def _unpivot_section(period_label: str, name: str, section_sql: str) -> str:
    """Build SQL that unpivots a report section into one row per metric value."""
    label_expr = "COLUMNS('^(month|category|profession|item|vendor|customer)$')"
    line_expr = (
        'row_number() OVER (ORDER BY "month")'
        if name.startswith("monthly")
        else '"position"'
    )
    if "summary" in name:
        label_expr, line_expr = "NULL::VARCHAR", "1"
    non_metric_pattern = (
        "position|month|category|profession|item|vendor|customer|last_sold|first|last"
    )
    return f"""
    SELECT '{period_label}' AS period_label, '{name}' AS section, line::INT AS line, metric, label, value
    FROM (SELECT {line_expr} AS line, {label_expr} AS label,
                 COLUMNS(lambda name: name NOT SIMILAR TO '{non_metric_pattern}')::DOUBLE
          FROM ({section_sql}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (line, label))))"""


def _csv_extract(name: str, section_sql: str, order: str, header: str) -> str:
    fields = ", ".join(f'"{column}"' for column in header.split("|"))
    return f"""
    SELECT '{name}' AS "extract", 0 AS line, '{header}' AS record
    UNION ALL
    SELECT '{name}', row_number() OVER (ORDER BY "{order}")::INT, concat_ws('|', {fields})
    FROM ({section_sql})"""


_LAST_YEAR = _sections(LAST_12_MONTHS)

PERIOD_FILTER = f"SELECT * FROM shop_sales WHERE {LAST_12_MONTHS}"
SALES_OVERALL = _sales_overall(LAST_12_MONTHS)
PURCHASES_OVERALL = _purchases_overall(LAST_12_MONTHS)
SUMMARY_KPIS = _LAST_YEAR["summary_kpis"]
MONTHLY_SALES_MOM = _LAST_YEAR["monthly_sales_mom"]
SALES_BY_CATEGORY = _LAST_YEAR["sales_by_category"]
SALES_BY_PROFESSION = _LAST_YEAR["sales_by_profession"]
TOP_ITEMS_BY_QUANTITY = _LAST_YEAR["top_items_by_quantity"]
TOP_ITEMS_BY_CREDITS = _LAST_YEAR["top_items_by_credits"]
TOP_VENDORS = _LAST_YEAR["top_vendors"]
MONTHLY_PURCHASES = _LAST_YEAR["monthly_purchases"]
PURCHASES_BY_CATEGORY = _LAST_YEAR["purchases_by_category"]
TOP_PURCHASE_VENDORS = _LAST_YEAR["top_purchase_vendors"]
CATEGORY_MARGIN = _LAST_YEAR["category_margin"]
CUSTOMER_SUMMARY = _LAST_YEAR["customer_summary"]
TOP_CUSTOMERS_BY_SPEND = _LAST_YEAR["top_customers_by_spend"]
TOP_CUSTOMERS_BY_ORDERS = _LAST_YEAR["top_customers_by_orders"]

PERIOD_BOUNDS = """
    SELECT 'All History' AS period_label, min(sale_date)::DATE AS start_date,
           max(sale_date)::DATE AS end_date
    FROM (SELECT sale_date FROM shop_sales UNION ALL SELECT sale_date FROM shop_purchases)
    UNION ALL SELECT 'Last 12 Months', DATE '2024-10-15', DATE '2025-10-15'
    UNION ALL SELECT 'Year-To-Date', DATE '2025-01-01', DATE '2025-10-15'"""

PERIOD_TOTALS = " UNION ALL ".join(
    f"""SELECT '{label}' AS period_label, {repr(start) if start else "NULL"}::DATE AS start_date, *
    FROM {_combined_overall(_start_date_filter(start))}"""
    for label, start in (_STARTS | {"Last 6 Months": "2025-03-03"}).items()
)

PERIOD_REPORT = " UNION ALL ".join(
    _unpivot_section(label, name, section_sql)
    for label, start in _STARTS.items()
    for name, section_sql in _sections(_start_date_filter(start)).items()
)

_MONTHLY_SALES_HEADER = (
    "month|sales|credits|prev_sales|prev_credits|mom_sales_delta|mom_credits_delta"
)
_MARGIN_HEADER = "category|sales_credits|purchase_credits|margin"
CSV_EXPORT = f"""
    {_csv_extract("monthly_sales", MONTHLY_SALES_MOM, "month", _MONTHLY_SALES_HEADER)} UNION ALL
    {_csv_extract("monthly_purchases", MONTHLY_PURCHASES, "month", "month|purchases|credits")} UNION ALL
    {_csv_extract("category_margin", CATEGORY_MARGIN, "position", _MARGIN_HEADER)}"""
