"""DuckDB SQL equivalents of the ingestion, data quality and maintenance queries."""

from stallbook.queries.mail_sql import PARSED_MAIL_CTES
from stallbook.queries.shared_sql import ACCEPTED_EVENTS, TRADE_COLUMNS, labelled

# The facts stored by a feed load, excluding their generated ids, whose values are unspecified.
LOADED_EVENT_FACTS = f"""
    WITH accepted AS ({ACCEPTED_EVENTS})
    SELECT mail_id, event_id, {TRADE_COLUMNS}, id AS known_customer_id
    FROM ({labelled("accepted")}) LEFT JOIN shop_customers ON name = customer"""

INVALID_SALES = """
    SELECT * FROM shop_sales
    WHERE coalesce(amount, -1) < 0 OR '' IN (vendor, item) OR sale_date IS NULL"""

DUPLICATE_SALES = """
    SELECT min(id) AS first_id, sale_date, vendor, item, customer_id, amount, count(*) AS copies,
           amount * (count(*) - 1) AS surplus_credits
    FROM shop_sales GROUP BY sale_date, vendor, item, customer_id, amount HAVING copies > 1"""

# Assumes unique keys and no missing required values, and checks only the remaining constraints.
CONSTRAINT_VIOLATIONS = """
    SELECT 'shop_sales' AS table_name, 'negative_amount' AS rule, id AS row_id
    FROM shop_sales WHERE amount < 0
    UNION ALL SELECT 'shop_purchases', 'negative_amount', id FROM shop_purchases WHERE amount < 0
    UNION ALL SELECT 'shop_sales', 'unknown_customer', id FROM shop_sales
        WHERE customer_id NOT IN (SELECT id FROM shop_customers)
    UNION ALL SELECT 'mail_ingests', 'link_count', id FROM mail_ingests
        WHERE (sale_id IS NULL) = (purchase_id IS NULL)
    UNION ALL SELECT 'mail_ingests', 'unknown_sale', id FROM mail_ingests
        WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM shop_sales)
    UNION ALL SELECT 'mail_ingests', 'unknown_purchase', id FROM mail_ingests
        WHERE purchase_id IS NOT NULL AND purchase_id NOT IN (SELECT id FROM shop_purchases)
    UNION ALL SELECT 'mail_ingests', 'repeated_mail_id', id FROM mail_ingests
        QUALIFY count(mail_id) OVER (PARTITION BY mail_id) > 1"""

LEDGER_RECONCILE = f"""
    WITH {PARSED_MAIL_CTES}
    SELECT file_path,
           CASE WHEN mails.file_mtime IS NULL THEN 'missing_file'
                WHEN id IS NULL AND mails.mail_id IN (SELECT mail_id FROM mail_ingests) THEN 'copy'
                WHEN id IS NULL THEN 'not_loaded'
                WHEN ledger.mail_id IS NOT NULL AND ledger.mail_id IS DISTINCT FROM mails.mail_id
                    THEN 'id_changed'
                WHEN ledger.file_mtime <> mails.file_mtime THEN 'modified' END AS status,
           mails.mail_id AS inbox_mail_id, ledger.mail_id AS ledger_mail_id
    FROM mails FULL JOIN mail_ingests ledger USING (file_path)
    WHERE status IS NOT NULL"""

# Replays each path's updates one at a time.
LEDGER_UPSERT = """
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY update_id) AS step
        FROM ledger_updates u
        WHERE (sale_id IS NULL) <> (purchase_id IS NULL)
          AND NOT EXISTS (FROM mail_ingests o
                          WHERE o.mail_id = u.mail_id AND o.file_path <> u.file_path)
          AND NOT EXISTS (FROM ledger_updates o WHERE o.mail_id = u.mail_id
                            AND o.file_path <> u.file_path AND o.update_id < u.update_id)),
    states AS (
        SELECT 0::BIGINT AS step, file_path, id AS stored_id,
               struct_pack(mail_id, file_mtime, inserted_at, sale_id, purchase_id,
                           applied := 0::BIGINT) AS entry
        FROM mail_ingests FULL JOIN (SELECT DISTINCT file_path FROM steps) USING (file_path)
        UNION ALL
        SELECT u.step, u.file_path, stored_id,
               CASE WHEN coalesce(u.sale_id, entry.sale_id) IS NOT NULL
                     AND coalesce(u.purchase_id, entry.purchase_id) IS NOT NULL THEN entry
                    ELSE struct_pack(mail_id := coalesce(u.mail_id, entry.mail_id),
                                     file_mtime := u.file_mtime, inserted_at := submitted_at,
                                     sale_id := u.sale_id, purchase_id := u.purchase_id,
                                     applied := entry.applied + 1) END
        FROM states JOIN steps u ON u.file_path = states.file_path AND u.step = states.step + 1)
    SELECT file_path, stored_id, entry.* FROM states
    QUALIFY step = max(step) OVER (PARTITION BY file_path)"""

MAIL_IDENTITY_GROUPS = f"""
    WITH RECURSIVE {PARSED_MAIL_CTES},
    ties AS MATERIALIZED (
        FROM (SELECT file_path, mail_id FROM mails
              UNION SELECT file_path, mail_id FROM mail_ingests
              UNION SELECT file_path, mail_id FROM ledger_updates)
        WHERE mail_id IS NOT NULL),
    neighbours AS MATERIALIZED (
        SELECT DISTINCT a.mail_id, b.mail_id AS other FROM ties a JOIN ties b USING (file_path)),
    reached AS (
        FROM neighbours
        UNION SELECT r.mail_id, n.other FROM reached r JOIN neighbours n ON n.mail_id = r.other),
    grouped AS (
        FROM ties JOIN (SELECT mail_id, min(other) AS group_id FROM reached GROUP BY 1)
        USING (mail_id))
    SELECT DISTINCT file_path, group_id, paths, mail_ids
    FROM grouped JOIN (
        SELECT group_id, count(DISTINCT file_path) AS paths, count(DISTINCT mail_id) AS mail_ids
        FROM grouped GROUP BY 1 HAVING paths + mail_ids > 2) USING (group_id)"""
