"""DuckDB SQL for the expected results of the queries in ``warehouse``."""

from starlift.queries.fragments_sql import (
    CATEGORY,
    FEED_RECORDS,
    SALE_COLUMNS_SQL,
    STORED_WATERMARK,
    UNIT_PRICE,
    latest_names_sql,
)

_SALES_IN_STAR = f"""
SELECT branch_id, b.branch_name, dealer_id, d.dealer_name, model_id, {CATEGORY} AS model_category,
       date_id, revenue, units_sold, {UNIT_PRICE} AS rev_per_unit
FROM bronze
LEFT JOIN {latest_names_sql("bronze", "branch")} b USING (branch_id)
LEFT JOIN {latest_names_sql("bronze", "dealer")} d USING (dealer_id)"""

_BRONZE_AFTER_TWO_LOADS = """
first_load AS (SELECT * FROM source_cars_data WHERE load_no <= 9 AND date_id IS NOT NULL),
bronze AS (
    SELECT * FROM first_load
    UNION ALL
    SELECT * FROM source_cars_data
    WHERE coalesce(date_id > (SELECT max(date_id) FROM first_load), date_id IS NOT NULL)
)"""

SALES_AFTER_SCHEDULED_RUN = f"""
WITH {FEED_RECORDS},
bronze AS (
    SELECT * FROM (SELECT {SALE_COLUMNS_SQL} FROM source_cars_data UNION ALL SELECT {SALE_COLUMNS_SQL} FROM whole_files)
    WHERE coalesce(date_id > {STORED_WATERMARK}, date_id IS NOT NULL)
)
{_SALES_IN_STAR}
"""

SALES_AFTER_TWO_LOADS = f"WITH {_BRONZE_AFTER_TWO_LOADS} {_SALES_IN_STAR}"

SALES_AFTER_BACKFILL = (
    f"WITH bronze AS (SELECT * FROM source_cars_data) {_SALES_IN_STAR}"
)

LAYERS_AFTER_FIRST_LOAD = """
WITH bronze AS (SELECT * FROM source_cars_data WHERE date_id IS NOT NULL),
layers AS (
    SELECT unnest(['bronze', 'silver', 'factsales']) AS table_name, count(*) AS row_count,
           sum(revenue)::BIGINT AS revenue,
           count(*) FILTER (branch_id IS NULL OR dealer_id IS NULL OR model_id IS NULL)
               AS incomplete_rows
    FROM bronze
    UNION ALL SELECT 'dim_branch', count(DISTINCT branch_id), NULL, 0 FROM bronze
    UNION ALL SELECT 'dim_dealer', count(DISTINCT dealer_id), NULL, 0 FROM bronze
    UNION ALL SELECT 'dim_model', count(DISTINCT model_id), NULL, 0 FROM bronze
    UNION ALL SELECT 'dim_date', count(DISTINCT date_id), NULL, 0 FROM bronze
)
SELECT *, (SELECT max(date_id) FROM bronze) AS stored_mark FROM layers
"""

DEALER_CATEGORY_REVENUE = f"""
WITH bronze AS (SELECT * FROM source_cars_data WHERE date_id IS NOT NULL)
SELECT dealer_id, dealer_name, model_category, count(*) AS sales, sum(revenue)::BIGINT AS revenue
FROM ({_SALES_IN_STAR}) GROUP BY ALL
"""

DAILY_TOTALS_AFTER_TWO_LOADS = f"""
WITH {_BRONZE_AFTER_TWO_LOADS}
SELECT date_id, count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold
FROM bronze GROUP BY date_id
"""

STAR_VERSIONS_AFTER_OVERLAP = f"""
WITH {_BRONZE_AFTER_TWO_LOADS},
versions AS (
    SELECT 1 AS version, max(date_id) AS mark, count(*) AS fact_rows FROM first_load
    UNION ALL
    SELECT 2, max(date_id), count(*) FROM bronze HAVING count(*) > (SELECT count(*) FROM first_load)
)
SELECT *, fact_rows AS bronze_rows, 0::BIGINT AS dangling_rows FROM versions
"""

SALES_AFTER_WITHDRAWAL = f"""
WITH remaining AS (SELECT * FROM source_cars_data WHERE load_no <> 11),
bronze AS (
    SELECT * FROM remaining r
    WHERE coalesce(date_id > (SELECT max(date_id) FROM remaining e WHERE e.load_no < r.load_no),
                   date_id IS NOT NULL)
)
SELECT * EXCLUDE (model_category, rev_per_unit), (SELECT max(date_id) FROM bronze) AS stored_mark
FROM ({_SALES_IN_STAR})
"""
