"""DuckDB SQL equivalents of the queries in ``streams``."""

from starlift.queries.fragments_sql import (
    CATEGORY,
    FEED_RECORDS,
    SALE_COLUMNS_SQL,
    UNIT_PRICE,
    converted_records_sql,
    latest_names_sql,
)

STREAMED_DEALERS = f"""
WITH arrivals AS (
    SELECT dealer_id,
           CASE WHEN min(load_no) <= 1 THEN 1 WHEN min(load_no) <= 9 THEN 2 ELSE 3 END AS wave
    FROM source_cars_data GROUP BY dealer_id
)
SELECT dealer_id, dealer_name, last_date_id,
       row_number() OVER (ORDER BY wave, dealer_id) AS dim_dealer_key
FROM {latest_names_sql("source_cars_data", "dealer")} JOIN arrivals USING (dealer_id)
"""

LATEST_FACTS = f"""
SELECT model_id, branch_id, dealer_id, date_id, load_no, revenue, units_sold,
       {UNIT_PRICE} AS rev_per_unit
FROM source_cars_data
QUALIFY row_number() OVER (PARTITION BY model_id, branch_id, dealer_id, date_id
    ORDER BY load_no DESC, revenue DESC NULLS LAST, units_sold DESC NULLS LAST) = 1
"""

DAILY_TOTALS = f"""
SELECT date_id, {CATEGORY} AS model_category, count(*) AS sale_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM (SELECT DISTINCT {SALE_COLUMNS_SQL} FROM source_cars_data) GROUP BY ALL
"""

VALID_FEED_RECORDS = f"""
WITH {FEED_RECORDS} SELECT file_name, {SALE_COLUMNS_SQL} FROM feed_records WHERE reason IS NULL
"""

CONVERTED_ORDERS = converted_records_sql("orders")
