"""DuckDB SQL equivalents of the queries in ``exports``."""

from starlift.model import RETAIL_SCHEMAS
from starlift.queries.fragments_sql import (
    CATALOG_VALUES,
    EXPORT_RECORDS,
    IS_TYPE_MISMATCH,
    as_integer,
    is_number,
    typed_records_sql,
)

_LATEST_RECORD_CTES = ",\n".join(f"""kept_{dataset} AS (
    SELECT {", ".join(schema.names)} FROM {typed_records_sql(dataset)}
    WHERE {schema.names[0]} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {schema.names[0]} ORDER BY file_name DESC, line_no DESC) = 1
)""" for dataset, schema in RETAIL_SCHEMAS.items())

FILE_DECISIONS = """
SELECT dataset, file_name,
       CASE WHEN dataset NOT IN (SELECT dataset FROM schema_catalog) THEN 'unknown_dataset'
            WHEN starts_with(file_name, 'part-') THEN 'read' ELSE 'ignored' END AS decision,
       count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count
FROM export_lines GROUP BY dataset, file_name
UNION ALL
SELECT DISTINCT dataset, NULL, 'no_folder', 0, 0
FROM schema_catalog ANTI JOIN export_lines USING (dataset)
"""

FIELD_COUNT_MISMATCHES = f"""
WITH {CATALOG_VALUES}
SELECT dataset, file_name, line_no, if(len(fields) < width, 'too_few', 'too_many') AS reason,
       len(fields)::INTEGER AS fields_found, width::INTEGER AS fields_expected, line_text
FROM records JOIN widths USING (dataset) WHERE len(fields) <> width
"""

INFERRED_TYPES = f"""
WITH {CATALOG_VALUES}
SELECT dataset, file_name, column_position, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN count({as_integer("value")}) = count(value) THEN 'integer'
            WHEN bool_and({is_number("value")}) THEN 'float' ELSE 'string' END AS inferred_type,
       count(value) AS value_count, count(line_no) - count(value) AS null_count,
       max(length(value))::INTEGER AS max_length
FROM (SELECT DISTINCT dataset, file_name FROM data_lines)
JOIN catalog USING (dataset)
LEFT JOIN cells USING (dataset, file_name, column_position)
GROUP BY ALL
"""

TYPE_MISMATCHES = f"""
WITH {CATALOG_VALUES},
judged AS (
    SELECT dataset, column_position, file_name, value, {IS_TYPE_MISMATCH} AS misfit
    FROM cells WHERE value IS NOT NULL
)
SELECT dataset, column_position, column_name, data_type, count(value) AS value_count,
       count(*) FILTER (misfit) AS misfit_count,
       count(DISTINCT file_name) FILTER (misfit) AS misfit_files,
       min(value) FILTER (misfit) AS least_misfit
FROM schema_catalog LEFT JOIN judged USING (dataset, column_position) GROUP BY ALL
"""

FOREIGN_KEY_VIOLATIONS = f"WITH {EXPORT_RECORDS}" + " UNION ALL ".join(
    f"""
SELECT '{foreign_key}' AS link, count(*) AS record_count, count(*) - count({foreign_key}) AS null_refs,
       count({foreign_key}) FILTER (id IS NULL) AS orphan_records,
       count(DISTINCT {foreign_key}) FILTER (id IS NULL) AS orphan_ids
FROM {typed_records_sql(dataset)}
LEFT JOIN (SELECT DISTINCT {RETAIL_SCHEMAS[parent_dataset].names[0]} AS id FROM {typed_records_sql(parent_dataset)})
    ON {foreign_key} = id"""
    for dataset, foreign_key, parent_dataset in (
        ("categories", "category_department_id", "departments"),
        ("products", "product_cateogry_id", "categories"),
        ("orders", "order_customer_id", "customers"),
        ("order_items", "order_item_order_id", "orders"),
        ("order_items", "order_item_product_id", "products"),
    )
)

DEPARTMENT_REVENUE = f"""
WITH {EXPORT_RECORDS}, {_LATEST_RECORD_CTES}
SELECT substr(order_date, 1, 7) AS order_month, department_id, department_name,
       count(*) AS item_count, count(DISTINCT order_item_order_id) AS order_count,
       sum(order_item_subtotal) AS revenue
FROM kept_order_items
LEFT JOIN kept_orders ON order_item_order_id = order_id
LEFT JOIN kept_products ON order_item_product_id = product_id
LEFT JOIN kept_categories ON product_cateogry_id = category_id
LEFT JOIN kept_departments ON category_department_id = department_id
GROUP BY ALL
"""

CURRENT_ORDERS = f"""
WITH {EXPORT_RECORDS}
SELECT order_id, order_date, order_customer_id, order_status, file_name,
       count(*) OVER (PARTITION BY order_id) AS record_count
FROM {typed_records_sql("orders")} WHERE reason IS NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
"""

ORDER_ITEMS_IN_STAR = f"""
WITH {EXPORT_RECORDS}, {_LATEST_RECORD_CTES},
products AS (
    SELECT *, row_number() OVER (ORDER BY product_id) AS dim_product_key FROM kept_products
),
customers AS (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS dim_customer_key FROM kept_customers
)
SELECT order_item_id, order_item_order_id AS order_id, order_item_quantity AS quantity,
       order_item_subtotal AS subtotal, order_date, product_id, product_name, customer_id,
       customer_state, dim_product_key, dim_customer_key
FROM kept_order_items
LEFT JOIN kept_orders o ON order_item_order_id = o.order_id
LEFT JOIN products ON order_item_product_id = product_id
LEFT JOIN customers ON order_customer_id = customer_id
"""
