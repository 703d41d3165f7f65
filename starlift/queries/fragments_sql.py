"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType

from starlift.model import RETAIL_SCHEMAS, SALE_COLUMNS

SALE_COLUMNS_SQL = ", ".join(SALE_COLUMNS)
CATEGORY = "split_part(model_id, '-', 1)"
UNIT_PRICE = "revenue::DOUBLE / nullif(units_sold, 0)"
STORED_WATERMARK = "(SELECT max(last_load) FROM water_table)"
IS_VALID_DATE_ID = "regexp_full_match(date_id, 'DT[0-9]{5}')"

CALENDAR_DATE = """
CASE WHEN sale_year BETWEEN 1000 AND 9999 AND sale_month BETWEEN 1 AND 12
          AND sale_day BETWEEN 1 AND 31
     THEN try_cast(printf('%04d-%02d-%02d', sale_year, sale_month, sale_day) AS DATE) END"""

SILVER = f"""
silver AS (
    SELECT *, {CATEGORY} AS model_category, {UNIT_PRICE} AS rev_per_unit FROM source_cars_data
)"""

DELIVERY_CTES = """
delivery_marks AS (
    SELECT load_no,
           (SELECT max(date_id) FROM source_cars_data s WHERE s.load_no < d.load_no) AS mark
    FROM (SELECT DISTINCT load_no FROM source_cars_data) d
),
delivered AS (
    SELECT *, coalesce(date_id <= mark, false) AS late,
           date_id IS NOT NULL AND NOT coalesce(date_id <= mark, false) AS on_time
    FROM source_cars_data JOIN delivery_marks USING (load_no)
)"""


def latest_names_sql(source: str, dimension: str) -> str:
    """Build a subquery for the latest name and date of each branch or dealer in ``source``."""
    return f"""(
    SELECT {dimension}_id, {dimension}_name, date_id AS last_date_id FROM {source}
    WHERE {dimension}_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {dimension}_id
        ORDER BY date_id DESC NULLS LAST, {dimension}_name DESC NULLS LAST) = 1
)"""


def as_integer(expr: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {is_integer} THEN try_cast(trim({expr}) AS {sql_type}) END)"


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


IS_TYPE_MISMATCH = f"""CASE data_type
    WHEN 'integer' THEN {as_integer("value")} IS NULL
    WHEN 'float' THEN NOT {is_number("value")}
    WHEN 'timestamp' THEN value < '0001' OR length(value) <> 19
        OR try_strptime(value, '%Y-%m-%d %H:%M:%S')::VARCHAR IS DISTINCT FROM value
    ELSE false END"""

_LINE_WITHOUT_CR = r"regexp_replace(line_text, '\r$', '')"

EXPORT_RECORDS = rf"""
data_lines AS (SELECT * FROM export_lines WHERE starts_with(file_name, 'part-')),
raw_records AS (
    SELECT *, regexp_extract_all(',' || {_LINE_WITHOUT_CR}, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS raw
    FROM data_lines WHERE {_LINE_WITHOUT_CR} <> ''
),
records AS (
    SELECT * EXCLUDE (raw), list_transform(
        list_transform(raw, lambda f: CASE WHEN starts_with(f, '"')
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END),
        lambda f: CASE WHEN f NOT IN (
            '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN f END
    ) AS fields
    FROM raw_records
)"""

CATALOG_VALUES = f"""{EXPORT_RECORDS},
catalog AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY column_position) AS place
    FROM schema_catalog
),
widths AS (SELECT dataset, count(*) AS width FROM schema_catalog GROUP BY ALL),
cells AS (
    SELECT dataset, file_name, line_no, column_position, data_type, fields[place] AS value
    FROM records JOIN widths USING (dataset) JOIN catalog USING (dataset)
    WHERE len(fields) <= width
)"""


def typed_records_sql(dataset: str) -> str:
    """Build a subquery that casts a dataset's ``records`` and sets ``reason`` on invalid rows."""
    schema = RETAIL_SCHEMAS[dataset]
    columns, mismatch_conditions = [], []
    for position, field in enumerate(schema, start=1):
        raw_expr = typed_expr = f"fields[{position}]"
        if isinstance(field.dataType, LongType):
            typed_expr = as_integer(raw_expr)
        elif isinstance(field.dataType, DoubleType):
            typed_expr = f"(CASE WHEN {is_number(raw_expr)} THEN try_cast(trim({raw_expr}) AS DOUBLE) END)"
        columns.append(f"{typed_expr} AS {field.name}")
        mismatch_conditions.append(f"({raw_expr} IS NOT NULL AND {typed_expr} IS NULL)")
    return f"""(
    SELECT file_name, line_no, {", ".join(columns)},
           CASE WHEN len(fields) > {len(schema)} THEN 'extra_fields'
                WHEN {" OR ".join(mismatch_conditions)} THEN 'bad_type' END AS reason
    FROM records WHERE dataset = '{dataset}'
)"""


def converted_records_sql(dataset: str) -> str:
    """Build a query for the records that match a dataset's schema, with their source file name."""
    return f"""WITH {EXPORT_RECORDS}
SELECT * EXCLUDE (line_no, reason) FROM {typed_records_sql(dataset)} WHERE reason IS NULL"""


def _feed_field_sql(header_name: str) -> str:
    return f"fields[list_position(names, '{header_name}')]"


def _feed_type_mismatch_sql(column: str, header_name: str) -> str:
    return f"WHEN {column} IS NULL AND {_feed_field_sql(header_name)} IS NOT NULL THEN '{column}'"


FEED_RECORDS = rf"""
feed_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || {_LINE_WITHOUT_CR}, ',("(?:[^"\\]|\\.?)*"?|[^,]*)', 1),
        lambda f: nullif(CASE WHEN starts_with(f, '"')
            THEN regexp_replace(
                regexp_extract(f, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
            ELSE f END, '')
    ) AS fields
    FROM car_feed_lines WHERE {_LINE_WITHOUT_CR} <> ''
),
headers AS (
    SELECT file_name, line_no AS header_line, list_transform(fields, lambda f: lower(f)) AS names,
           list_bool_and(list_transform(
               ['branch_id', 'dealer_id', 'model_id', 'revenue', 'units_sold', 'date_id', 'day',
                'month', 'year', 'branchname', 'dealername'],
               lambda wanted: len(list_filter(fields, lambda f: lower(f) = wanted)) = 1
           )) AS header_ok
    FROM feed_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
),
feed_values AS (
    SELECT *,
           {_feed_field_sql("branch_id")} AS branch_id,
           {_feed_field_sql("dealer_id")} AS dealer_id,
           {_feed_field_sql("model_id")} AS model_id,
           {as_integer(_feed_field_sql("revenue"))} AS revenue,
           {as_integer(_feed_field_sql("units_sold"))} AS units_sold,
           {_feed_field_sql("date_id")} AS date_id,
           {as_integer(_feed_field_sql("day"), "INTEGER")} AS sale_day,
           {as_integer(_feed_field_sql("month"), "INTEGER")} AS sale_month,
           {as_integer(_feed_field_sql("year"), "INTEGER")} AS sale_year,
           {_feed_field_sql("branchname")} AS branch_name,
           {_feed_field_sql("dealername")} AS dealer_name
    FROM feed_lines JOIN headers USING (file_name) WHERE line_no > header_line
),
feed_misfits AS (
    SELECT *, CASE {_feed_type_mismatch_sql("revenue", "revenue")} {_feed_type_mismatch_sql("units_sold", "units_sold")}
                   {_feed_type_mismatch_sql("sale_day", "day")} {_feed_type_mismatch_sql("sale_month", "month")}
                   {_feed_type_mismatch_sql("sale_year", "year")} END AS misfit
    FROM feed_values
),
feed_records AS (
    SELECT *, CASE WHEN NOT header_ok THEN 'header'
                   WHEN len(fields) <> len(names) THEN 'field_count'
                   WHEN misfit IS NOT NULL THEN 'number' END AS reason
    FROM feed_misfits
),
whole_files AS (
    SELECT * FROM feed_records QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
)"""
