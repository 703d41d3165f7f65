"""DuckDB SQL equivalents of the queries in ``increments``."""

from starlift.queries.fragments_sql import (
    DELIVERY_CTES,
    IS_VALID_DATE_ID,
    SALE_COLUMNS_SQL,
    SILVER,
    STORED_WATERMARK,
)

_PENDING = f"coalesce(date_id > {STORED_WATERMARK}, date_id IS NOT NULL)"

ROWS_ABOVE_WATERMARK = f"""
SELECT {SALE_COLUMNS_SQL}, (SELECT max(date_id) FROM source_cars_data) AS new_mark
FROM source_cars_data WHERE {_PENDING}
"""

VALID_ROWS_ABOVE_WATERMARK = f"""
SELECT {SALE_COLUMNS_SQL}, max(date_id) OVER () AS new_mark
FROM source_cars_data WHERE {_PENDING} AND {IS_VALID_DATE_ID}
"""

WATERMARK_STATUS = f"""
WITH flagged AS (
    SELECT date_id, {_PENDING} AS pending, {IS_VALID_DATE_ID} AS proper FROM source_cars_data
)
SELECT {STORED_WATERMARK} AS last_load, max(date_id) AS max_date,
       max(date_id) FILTER (proper) AS max_proper_date,
       count(*) FILTER (pending) AS pending_rows,
       count(date_id) FILTER (NOT pending) AS covered_rows,
       count(*) - count(date_id) AS undated_rows,
       count(*) FILTER (pending AND NOT proper) AS misspelt_pending_rows
FROM flagged
"""

RUN_LOG = f"""
WITH {DELIVERY_CTES}
SELECT load_no, mark AS mark_before, coalesce(max(date_id) FILTER (on_time), mark) AS mark_after,
       count(*) FILTER (on_time) AS rows_copied, count(*) FILTER (late) AS late_rows,
       count(*) - count(date_id) AS undated_rows
FROM delivered GROUP BY load_no, mark
"""

LATE_ROWS = f"""
WITH {DELIVERY_CTES}
SELECT {SALE_COLUMNS_SQL}, load_no, mark, if(date_id = mark, 'at_mark', 'below_mark') AS lateness
FROM delivered WHERE late
"""

BACKFILL_BY_DATE = f"""
WITH {DELIVERY_CTES}
SELECT date_id, count(*) FILTER (on_time) AS rows_before,
       count(*) FILTER (NOT on_time) AS rows_added, count(*) AS rows_after,
       (sum(revenue) FILTER (NOT on_time))::BIGINT AS revenue_added
FROM delivered GROUP BY date_id
"""

SILVER_ROWS = f"WITH {SILVER} SELECT * EXCLUDE (load_no) FROM silver"

SILVER_UP_TO_WATERMARK = f"{SILVER_ROWS} WHERE date_id <= {STORED_WATERMARK}"
