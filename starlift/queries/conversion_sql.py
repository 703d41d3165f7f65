"""DuckDB reference SQL for the queries in ``conversion``."""

from starlift.model import RETAIL_SCHEMAS
from starlift.queries.fragments_sql import (
    CATALOG_VALUES,
    EXPORT_RECORDS,
    IS_TYPE_MISMATCH,
    converted_records_sql,
    typed_records_sql,
)

_DATASET_CTES = f"""{CATALOG_VALUES},
datasets AS (
    SELECT dataset,
           CASE WHEN count(file_name) = 0 THEN 'no_files'
                WHEN max(len(fields)) > width THEN 'malformed' ELSE 'converted' END AS status,
           count(DISTINCT file_name) AS files_in, count(fields) AS records_in
    FROM widths LEFT JOIN data_lines USING (dataset)
    LEFT JOIN records USING (dataset, file_name, line_no)
    GROUP BY dataset, width
)"""

DATASET_STATUS = f"""
WITH {_DATASET_CTES}
SELECT *, if(status = 'converted', records_in, 0) AS records_out,
       (SELECT count(*) FROM cells c
        WHERE c.dataset = d.dataset AND value IS NULL AND status = 'converted') AS null_values
FROM datasets d
"""

DATASET_STATUS_WITH_DECLARED_TYPES = f"""
WITH {_DATASET_CTES},
corrected AS (
    SELECT * REPLACE (
        if((dataset, column_name) = ('orders', 'order_customer_id'), 'integer', data_type)
        AS data_type)
    FROM cells JOIN (SELECT dataset, column_position, column_name FROM catalog)
        USING (dataset, column_position)
),
fitting AS (
    SELECT dataset, count(*) - count(value) AS nulls FROM corrected
    GROUP BY dataset, file_name, line_no HAVING count(value) FILTER ({IS_TYPE_MISMATCH}) = 0
)
SELECT dataset, if(status = 'malformed', 'converted', status) AS status, files_in, records_in,
       count(nulls) AS records_out, coalesce(sum(nulls), 0)::BIGINT AS null_values
FROM datasets LEFT JOIN fitting USING (dataset) GROUP BY ALL
"""

SELECTED_FILE_STATUS = f"""
WITH {_DATASET_CTES},
listed AS (
    SELECT dataset, coalesce(status, 'unknown_dataset') AS status
    FROM (VALUES ('orders'), ('refunds'), ('products'), ('shipments')) names(dataset)
    LEFT JOIN datasets USING (dataset)
)
SELECT dataset, file_name, status, count(fields) AS records_out
FROM listed JOIN data_lines USING (dataset) LEFT JOIN records USING (dataset, file_name, line_no)
WHERE status = 'converted' GROUP BY ALL
UNION ALL
SELECT dataset, NULL, status, 0 FROM listed WHERE status <> 'converted'
"""

CONVERTED_PRODUCTS = converted_records_sql("products")

_CUSTOMER_IF_CONVERTED = ", ".join(
    f"CASE WHEN reason IS NULL THEN {name} END AS {name}"
    for name in RETAIL_SCHEMAS["customers"].names
)

CUSTOMER_OUTCOMES = f"""
WITH {EXPORT_RECORDS}
SELECT file_name, line_no, coalesce(reason, 'converted') AS outcome, {_CUSTOMER_IF_CONVERTED}
FROM {typed_records_sql("customers")}
"""
