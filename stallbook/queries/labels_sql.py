"""DuckDB SQL equivalents of the labelling queries."""

from stallbook.queries import shared_sql
from stallbook.queries.shared_sql import rule_matches, with_matching_rule

_FACTS = """facts AS (
    SELECT 'sale' AS kind, * FROM shop_sales
    UNION ALL BY NAME SELECT 'purchase' AS kind, * FROM shop_purchases)"""

CLEAN_ITEM = f"""
    SELECT DISTINCT event_id, cleaned AS item, cleaned IS DISTINCT FROM given AS changed
    FROM (SELECT event_id, item AS given, {shared_sql.CLEAN_ITEM} AS cleaned FROM trade_events)"""

CLASSIFY_SALES = f"""
    SELECT DISTINCT event_id, priority, rule_profession AS profession, rule_category AS category
    FROM ({with_matching_rule("trade_events")}) WHERE kind = 'sale'"""

CLASSIFY_PURCHASES = f"""
    SELECT DISTINCT event_id, priority, rule_category AS category
    FROM ({with_matching_rule("trade_events")}) WHERE kind = 'purchase'"""

RULE_COVERAGE = f"""
    WITH {_FACTS}
    SELECT r.priority, r.kind, count(fact.id) AS "matched",
           count(*) FILTER (fact.priority = r.priority) AS won,
           coalesce(sum(amount) FILTER (fact.priority = r.priority), 0)::BIGINT AS won_credits,
           CASE WHEN "matched" = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' ELSE 'active' END
               AS status
    FROM label_rules r LEFT JOIN ({with_matching_rule("facts")}) fact ON {rule_matches("fact", "r")}
    GROUP BY r.priority, r.kind"""

LABEL_BACKFILL = f"""
    WITH {_FACTS}
    SELECT kind, id, if(kind = 'sale', coalesce(fact.profession, rule_profession), NULL)
               AS profession, coalesce(fact.category, rule_category) AS category
    FROM ({with_matching_rule("facts")}) fact
    WHERE fact.category IS NULL AND rule_category IS NOT NULL
       OR kind = 'sale' AND fact.profession IS NULL AND rule_profession IS NOT NULL"""

UNLABELLED_ITEMS = f"""
    WITH {_FACTS}
    SELECT kind, item, count(*) AS facts, sum(amount)::BIGINT AS credits,
           count(DISTINCT vendor) AS vendors, max(sale_date) AS last_seen
    FROM ({with_matching_rule("facts")}) WHERE category IS NULL AND rule_category IS NULL
    GROUP BY kind, item"""

LABEL_CONFLICTS = f"""
    WITH {_FACTS}
    SELECT kind, priority, rule_category, category AS stored_category, count(*) AS facts,
           sum(amount)::BIGINT AS credits, min(item) AS example
    FROM ({with_matching_rule("facts")}) WHERE category <> rule_category GROUP BY 1, 2, 3, 4"""
