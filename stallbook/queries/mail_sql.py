"""DuckDB SQL equivalents of the mail ingestion queries."""

from stallbook.operators.mail import (
    PURCHASE_BODY_PATTERN,
    SALE_BODY_PATTERN,
    TIMESTAMP_PATTERN,
)
from stallbook.queries.shared_sql import (
    PATH_ORDER,
    WHITESPACE_PATTERN,
    TRADE_COLUMNS,
    labelled,
    trim_whitespace,
)


def _regexp_extract(expr: str, pattern: str, group_index: int) -> str:
    pattern = pattern.replace(r"\s", WHITESPACE_PATTERN)
    return f"regexp_extract({expr}, '(?is){pattern}', {group_index})"


def _extract_field(sale_group: int, purchase_group: int) -> str:
    sale_expr = _regexp_extract("body", SALE_BODY_PATTERN, sale_group)
    purchase_expr = _regexp_extract("body", PURCHASE_BODY_PATTERN, purchase_group)
    return trim_whitespace(f"if(kind = 'sale', {sale_expr}, {purchase_expr})")


# CTEs ending in "mails" (all mails, with a rejection reason if invalid) and "usable" (valid only).
PARSED_MAIL_CTES = rf"""
    split AS (
        SELECT file_path, file_mtime, list_filter(list_transform(
            regexp_split_to_array(replace(decode(content, 'ignore'), chr(65533), ''), '[\r\n]'),
            lambda line: {trim_whitespace("line")}), lambda line: line <> '') AS lines
        FROM mail_files WHERE ends_with(file_path, '.mail')),
    envelopes AS MATERIALIZED (
        SELECT file_path, file_mtime, lines[1] AS mail_id, len(lines)::INT AS n_lines,
               lines[3] AS event, lines[5] AS body, {_regexp_extract("lines[4]", TIMESTAMP_PATTERN, 1)} AS digits,
               CASE WHEN try_cast(digits AS BIGINT) <= 253402300799
                    THEN make_timestamp(try_cast(digits AS BIGINT) * 1000000) END AS sale_date,
               CASE WHEN contains(event, 'Vendor Sale Complete') THEN 'sale'
                    WHEN contains(event, 'Vendor Item Purchased') THEN 'purchase' END AS kind
        FROM split),
    mails AS MATERIALIZED (
        SELECT *, {_extract_field(1, 2)} AS vendor, {_extract_field(2, 1)} AS item,
               if(kind = 'sale', {trim_whitespace(_regexp_extract("body", SALE_BODY_PATTERN, 3))}, NULL) AS customer,
               try_cast({_extract_field(4, 3)} AS BIGINT) AS amount,
               CASE WHEN n_lines < 6 THEN 'too_few_lines' WHEN digits = '' THEN 'missing_timestamp'
                    WHEN sale_date IS NULL THEN 'invalid_timestamp'
                    WHEN kind IS NULL THEN 'unknown_event'
                    WHEN amount IS NULL THEN 'bad_' || kind || '_body' END AS reason
        FROM envelopes),
    usable AS (SELECT * FROM mails WHERE reason IS NULL)"""

_DEDUPLICATE_BY_MAIL_ID = (
    f"QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY {PATH_ORDER}) = 1"
)

MAIL_SCAN = """
    SELECT file_path, file_mtime, octet_length(content) AS n_bytes, sha256(content) AS sha256
    FROM mail_files WHERE ends_with(file_path, '.mail')"""

MAIL_ENVELOPE = f"""
    WITH {PARSED_MAIL_CTES} SELECT file_path, mail_id, n_lines, event, sale_date, body FROM mails"""

MAIL_SALES = f"""
    WITH {PARSED_MAIL_CTES}
    SELECT file_path, mail_id, sale_date, vendor, item, customer, amount
    FROM usable WHERE kind = 'sale'"""

MAIL_PURCHASES = f"""
    WITH {PARSED_MAIL_CTES}
    SELECT file_path, mail_id, sale_date, vendor, item, amount
    FROM usable WHERE kind = 'purchase'"""

MAIL_REJECTS = f"WITH {PARSED_MAIL_CTES} SELECT file_path, reason FROM mails WHERE reason IS NOT NULL"

MAIL_ID_CONFLICTS = f"""
    WITH {PARSED_MAIL_CTES}
    SELECT mail_id, count(*) AS copies,
           count(DISTINCT (kind, sale_date, vendor, item, customer, amount)) AS versions,
           min(amount) AS min_amount, max(amount) AS max_amount,
           first(file_path ORDER BY {PATH_ORDER}) AS kept_path
    FROM usable GROUP BY mail_id HAVING versions > 1"""

NEW_MAIL = f"""
    WITH {PARSED_MAIL_CTES}
    SELECT mail_id, file_path, file_mtime, count(*) OVER (PARTITION BY mail_id) AS copies
    FROM usable ANTI JOIN mail_ingests by_path USING (file_path)
                ANTI JOIN mail_ingests by_id USING (mail_id)
    {_DEDUPLICATE_BY_MAIL_ID}"""

INCOMPLETE_MAIL = """
    SELECT file_path, mail_id, if(s.id IS NULL, 'purchase', 'sale') AS kind
    FROM mail_ingests
    LEFT JOIN shop_sales s ON s.id = sale_id AND (s.profession IS NULL OR s.category IS NULL)
    LEFT JOIN shop_purchases p ON p.id = purchase_id AND p.category IS NULL
    WHERE coalesce(s.id, p.id) IS NOT NULL"""

MAIL_INGEST = f"""
    WITH {PARSED_MAIL_CTES}, firsts AS (SELECT * FROM usable {_DEDUPLICATE_BY_MAIL_ID})
    SELECT mail_id, file_path, {TRADE_COLUMNS} FROM ({labelled("firsts")})"""

# CTEs for an incremental load: "stored" contains the newly written fact rows and
# "kept_sales" contains the existing sales that the load leaves unchanged.
LOAD_CTES = f"""
    {PARSED_MAIL_CTES},
    incomplete AS ({INCOMPLETE_MAIL}),
    reparsed AS (
        SELECT * FROM usable SEMI JOIN incomplete USING (file_path)
        WHERE NOT EXISTS (FROM mail_ingests other WHERE other.mail_id = usable.mail_id
                                                    AND other.file_path <> usable.file_path)
        {_DEDUPLICATE_BY_MAIL_ID}),
    held AS (
        SELECT mail_id FROM mail_ingests ANTI JOIN reparsed USING (file_path)
        UNION SELECT mail_id FROM reparsed),
    inserted AS (
        SELECT * FROM usable ANTI JOIN mail_ingests USING (file_path) ANTI JOIN held USING (mail_id)
        {_DEDUPLICATE_BY_MAIL_ID}),
    taken AS (
        SELECT *, 'reparsed' AS outcome FROM reparsed UNION ALL SELECT *, 'inserted' FROM inserted),
    stored AS (SELECT file_path, outcome, {TRADE_COLUMNS} FROM ({labelled("taken")})),
    kept_sales AS (
        SELECT * FROM shop_sales ANTI JOIN (
            SELECT sale_id AS id FROM mail_ingests SEMI JOIN reparsed USING (file_path)) USING (id))
"""

_OUTCOMES = f"""
    SELECT file_path, mail_id,
           CASE WHEN stored.outcome IS NOT NULL THEN stored.outcome
                WHEN file_path IN (SELECT file_path FROM incomplete) THEN 'failed'
                WHEN file_path IN (SELECT file_path FROM mail_ingests)
                  OR mail_id IN (FROM held) OR winner < {PATH_ORDER} THEN 'skipped'
                ELSE 'failed' END AS outcome, {TRADE_COLUMNS}
    FROM (SELECT file_path, mail_id FROM mails) LEFT JOIN stored USING (file_path)
    LEFT JOIN (SELECT mail_id, {PATH_ORDER} AS winner FROM inserted) USING (mail_id)"""

REPARSE_INCOMPLETE = f"""
    WITH {LOAD_CTES} SELECT * FROM ({_OUTCOMES}) SEMI JOIN incomplete USING (file_path)"""

INGEST_SUMMARY = f"""
    WITH {LOAD_CTES}
    SELECT count(*) AS found, count(*) FILTER (outcome IN ('inserted', 'reparsed')) AS inserted,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'failed') AS failed
    FROM ({_OUTCOMES})"""

MAIL_INGEST_INCREMENTAL = f"""
    WITH {LOAD_CTES}
    SELECT * FROM ({_OUTCOMES}) LEFT JOIN (
        SELECT customer, count(*) AS customer_sales
        FROM (SELECT name AS customer FROM kept_sales JOIN shop_customers c ON c.id = customer_id
              UNION ALL SELECT customer FROM stored)
        GROUP BY customer) USING (customer)"""
