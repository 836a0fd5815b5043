"""Parse manually maintained CSV sales sheets using each file's own header.

Spark's CSV reader applies one schema to all files by position and can't distinguish empty fields
from missing ones. Headers vary between sheets, so they are parsed with string functions instead.
"""

from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    count,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    try_make_timestamp_ntz,
    when,
)

from stallbook.functions.dates import is_midnight
from stallbook.functions.numbers import sum_or_zero
from stallbook.functions.text import trim_whitespace
from stallbook.operators.customers import with_customer_names
from stallbook.operators.frames import (
    skew_safe_join,
    union_all,
    with_computed,
    with_new_ids,
)
from stallbook.operators.ordering import with_running_totals
from stallbook.sources.scratch import materialize

# Field names in a sheet's header.
REQUIRED_FIELDS = ("Date", "Vendor", "Customer", "Item", "Price")
LABEL_FIELDS = ("Profession", "Category")

# Two-digit years at or above this value map to 19xx, lower ones to 20xx.
TWO_DIGIT_YEAR_PIVOT = 69

# Sales are matched on these columns; labels are ignored.
SALE_MATCH_KEY = ["sale_date", "vendor", "item", "customer", "amount"]
SALE_COLUMNS = (*SALE_MATCH_KEY, "profession", "category")

# Column holding each chunk's record offset when a large sheet is split.
RECORDS_BEFORE = "records_before"

# A field that starts with a quote extends to the closing quote or end of file. Any trailing text,
# like an unquoted field, is read literally up to the next comma or line break.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?+(.*)'

_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_records(content: Column | str) -> Column:
    """Split CSV text into records, dropping a leading byte-order mark and empty lines."""
    text = regexp_replace(content, "^\N{BYTE ORDER MARK}", "")
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_fields(record: Column | str) -> Column:
    """Split a CSV record into unquoted fields."""
    return transform(_quoted_fields(record), _unquote)


def parse_sheets(sheets: DataFrame, id_offset: int = 0) -> DataFrame:
    """Parse each record into a new ``fact_id``, ``raw_`` fields, and a sale or reject ``reason``."""
    records = _raw_records(sheets, id_offset)
    sales = with_computed(records, sale_date=_parse_sale_date(), amount=_parse_amount())
    reason = (
        when(isnotnull("raw_date") & isnull("sale_date"), "bad_date")
        .when(isnotnull("raw_price") & isnull("amount"), "bad_price")
        .when(col("lacks_field"), "missing_field")
        .when(col("amount") < 0, "negative_amount")
    )
    return sales.select(
        "file_path",
        "record_number",
        "fact_id",
        reason.alias("reason"),
        *map(_raw_column_name, REQUIRED_FIELDS),
        "sale_date",
        *(
            trim_whitespace(_raw_column_name(name)).alias(name)
            for name in ("vendor", "item", "customer")
        ),
        "amount",
        *(
            nullif(trim_whitespace(_raw_column_name(name)), lit("")).alias(name.lower())
            for name in LABEL_FIELDS
        ),
    )


def sheet_sales(records: DataFrame) -> DataFrame:
    """Return the sales from valid records, keeping duplicates."""
    return records.filter(isnull("reason")).select(
        "file_path", "record_number", *SALE_COLUMNS
    )


def sheet_rejects(records: DataFrame) -> DataFrame:
    """Return rejected records with their raw fields and first failed validation check."""
    rejected = records.filter(isnotnull("reason"))
    return rejected.select(
        "file_path", "record_number", "reason", *map(_raw_column_name, REQUIRED_FIELDS)
    )


def sheet_overlap(
    sheets: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count each sheet's sales that are already stored or also appear in another sheet."""
    file_counts = materialize(
        sheet_sales(parse_sheets(sheets)).groupBy("file_path", *SALE_MATCH_KEY).count()
    )
    duplicates = (
        union_all([file_counts, comparable_sales(sales, customers)])
        .groupBy(*SALE_MATCH_KEY)
        .agg(count("file_path").alias("files"), (count("id") > 0).alias("stored"))
        .filter((col("files") > 1) | ((col("files") == 1) & col("stored")))
    )
    record_count = col("count")
    is_stored = col("stored")
    return (
        union_all(
            [
                sheets.select("file_path"),
                skew_safe_join(file_counts, duplicates, SALE_MATCH_KEY, "left"),
            ]
        )
        .groupBy("file_path")
        .agg(
            sum_or_zero(record_count).alias("records"),
            sum_or_zero(when(is_stored, record_count)).alias("already_stored"),
            sum_or_zero(when(is_stored, record_count * col("amount"))).alias(
                "stored_credits"
            ),
            sum_or_zero(when(col("files") > 1, record_count)).alias("in_other_files"),
        )
    )


def comparable_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return stored sales at midnight, the only ones a date-only sheet record can duplicate."""
    midnight_sales = sales.filter(is_midnight("sale_date"))
    return with_customer_names(midnight_sales, customers).select(*SALE_MATCH_KEY, "id")


def count_missing_sales(listed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows to insert for each distinct sale in the sheets, as ``added``.

    Duplicates within a file are genuine repeat purchases, but files may overlap. ``in_sheets`` is
    therefore the highest count in any one file, and ``file_path`` is that file, with ties broken
    by ascending path.
    """
    file_counts = listed.groupBy(*SALE_MATCH_KEY, "file_path").count()
    max_count_file = F.min(when(isnotnull("count"), struct(-col("count"), "file_path")))
    return (
        union_all([file_counts, stored])
        .groupBy(*SALE_MATCH_KEY)
        .agg(
            max_count_file["file_path"].alias("file_path"),
            F.max("count").alias("in_sheets"),
            count("id").alias("stored_before"),
        )
        .dropna(subset="in_sheets")
        .withColumn("added", greatest(col("in_sheets") - col("stored_before"), lit(0)))
    )


def missing_records(listed: DataFrame, missing_counts: DataFrame) -> DataFrame:
    """For each sale in :func:`count_missing_sales`, return its file's first ``added`` matches."""
    join_keys = [*SALE_MATCH_KEY, "file_path"]
    candidates = listed.join(
        missing_counts.filter(col("added") > 0), join_keys
    ).withColumn("copies", lit(1))
    is_new = col("stored_before") == 0
    numbered = with_running_totals(
        candidates.filter(~is_new), ["copies"], ["record_number"], per=join_keys
    )
    missing_copies = numbered.filter(col("running_copies") <= col("added"))
    return union_all([candidates.filter(is_new), missing_copies]).select(
        *listed.columns
    )


def _raw_records(sheets: DataFrame, id_offset: int) -> DataFrame:
    """Extract each record's known fields as strings, null if missing from the header or record."""
    field_names = REQUIRED_FIELDS + LABEL_FIELDS
    files = with_computed(sheets, records=split_records("content"))
    files = with_computed(files, header=split_fields(get("records", 0)))
    files = with_computed(files, places=array(*map(_last_header_index, field_names)))

    record_offset = (
        col(RECORDS_BEFORE)
        if RECORDS_BEFORE in sheets.columns
        else lit(0).cast("bigint")
    )
    records = (
        files.select(
            "file_path", "places", record_offset.alias("before"), posexplode("records")
        )
        .filter(col("pos") > 0)
        .selectExpr(
            "file_path", "places", "before + pos AS record_number", "col AS text"
        )
    )
    # Sheet sizes are skewed, from header-only to a large share of all records. The single shuffle
    # that assigns IDs also rebalances the partitions.
    records = with_new_ids(
        records, "fact_id", ["file_path", "record_number"], id_offset
    )
    records = with_computed(records, fields=_quoted_fields("text"))
    positions = {name: get("places", index) for index, name in enumerate(field_names)}
    is_truncated = array_max("places") >= size("fields")
    has_missing_field = reduce(
        or_, (positions[name].isNull() for name in REQUIRED_FIELDS), is_truncated
    )
    fields = {
        _raw_column_name(name): get("fields", position)
        for name, position in positions.items()
    }
    records = with_computed(records, lacks_field=has_missing_field, **fields)

    # Unquoting all seven fields at once would generate a method too large for the JVM to compile.
    for batch in batched(fields, 4):
        records = with_computed(
            records, **{name: _unquote(col(name)) for name in batch}
        )
    return records


def _last_header_index(name: str) -> Column:
    reverse_position = nullifzero(array_position(reverse("header"), name))
    return (size("header") - reverse_position).cast("int")


def _quoted_fields(record: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    text = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), text).otherwise(field)


def _raw_column_name(name: str) -> str:
    return f"raw_{name.lower()}"


def _parse_sale_date() -> Column:
    """Parse an M/d/yy date as a midnight timestamp, or null if the date is invalid."""
    parts = split("raw_date", "/")
    month, day, year = (get(parts, index).cast("int") for index in range(3))
    year = year + when(year >= TWO_DIGIT_YEAR_PIVOT, 1900).otherwise(2000)
    start_of_day = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(col("raw_date").rlike(_DATE_PATTERN), start_of_day)


def _parse_amount() -> Column:
    """Parse the price, truncating toward zero.

    The regex is needed because Spark's cast also accepts values such as "12d" and "0x1p4".
    """
    text = trim_whitespace(translate("raw_price", ',"', ""))
    number = regexp_substr(text, lit(_DECIMAL_PATTERN)).cast("double")
    return when(number < 2.0**63, number.try_cast("bigint"))
