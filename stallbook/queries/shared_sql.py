"""DuckDB SQL fragments shared across query modules."""

LAST_12_MONTHS = "sale_date >= TIMESTAMP '2024-10-15'"
CATEGORY = "coalesce(category, '(uncategorized)')"
PROFESSION = "coalesce(profession, '(unknown)')"
PATH_ORDER = "string_split(file_path, '/')"

# Regex character class matching Unicode whitespace.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(text: str) -> str:
    return (
        f"trim(regexp_replace(lower({text}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def fold_case(text: str) -> str:
    """Build SQL to case-fold Latin and Cyrillic text, as DuckDB lacks full case folding."""
    return f"replace(lower({text}), 'ß', 'ss')"


def mean(total: str, count: str, decimal_places: int = 0) -> str:
    """Build SQL for ``total / count``, rounded half away from zero using integer arithmetic."""
    scale = 10**decimal_places
    scaled_quotient = (
        f"(abs({total}) * {2 * scale} + {count}) // nullif(2 * {count}, 0)"
    )
    return f"(sign({total}) * ({scaled_quotient}))::DOUBLE / {scale}"


def rule_matches(trade_alias: str, rule_alias: str) -> str:
    """Build the join condition that matches a labelling rule to a trade."""
    vendor, item = (
        fold_case(f"coalesce({trade_alias}.{name}, '')") for name in ("vendor", "item")
    )
    return f"""{rule_alias}.kind = {trade_alias}.kind
        AND coalesce(contains({vendor}, {fold_case(f"{rule_alias}.vendor_keyword")}), true)
        AND (coalesce(len({rule_alias}.item_keywords), 0) = 0 OR len(list_filter(
            {rule_alias}.item_keywords, lambda word: contains({item}, {fold_case("word")}))) > 0)"""


def with_matching_rule(trades: str) -> str:
    """Build SQL that adds the ``priority`` and labels of the first matching rule to each trade."""
    return f"""
    SELECT trade.*, winner.priority, winner.rule_profession, winner.rule_category
    FROM {trades} trade LEFT JOIN (
        SELECT offer.*, priority, profession AS rule_profession, category AS rule_category
        FROM (SELECT DISTINCT kind, vendor, item FROM {trades}) offer
        JOIN label_rules ON {rule_matches("offer", "label_rules")}
        QUALIFY row_number() OVER (PARTITION BY offer.kind, vendor, item ORDER BY priority) = 1
    ) winner ON winner.kind = trade.kind
        AND winner.vendor IS NOT DISTINCT FROM trade.vendor
        AND winner.item IS NOT DISTINCT FROM trade.item"""


CLEAN_ITEM = rf"""CASE WHEN kind = 'sale'
    THEN regexp_replace(item, '(?i){WHITESPACE_PATTERN}*\|{WHITESPACE_PATTERN}*Orvex{WHITESPACE_PATTERN}*$', '') ELSE item END"""


def labelled(trades: str) -> str:
    """Build SQL that cleans ``trades`` and adds profession and category, as a load does."""
    return f"""
    WITH cleaned AS (SELECT * REPLACE ({CLEAN_ITEM} AS item) FROM {trades})
    SELECT *, if(kind = 'sale', rule_profession, NULL) AS profession, rule_category AS category
    FROM ({with_matching_rule("cleaned")})"""


ACCEPTED_EVENTS = """
    SELECT * REPLACE (if(kind = 'sale', customer, NULL) AS customer)
    FROM trade_events
    WHERE (kind = 'purchase' OR kind = 'sale' AND customer IS NOT NULL)
      AND sale_date IS NOT NULL AND vendor IS NOT NULL AND item IS NOT NULL AND amount >= 0
    QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY received_at, event_id) = 1"""

TRADE_COLUMNS = "kind, sale_date, vendor, item, customer, amount, profession, category"
