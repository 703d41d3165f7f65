"""DuckDB reference SQL for the queries in ``analysis`` that have exact results."""

from starlift.queries.fragments_sql import (
    CALENDAR_DATE,
    DELIVERY_CTES,
    IS_VALID_DATE_ID,
    SALE_COLUMNS_SQL,
    SILVER,
    latest_names_sql,
)

_ID_COLUMNS = ("branch_id", "dealer_id", "model_id", "date_id")
_ANY_MISSING = " OR ".join(f"coalesce({name}, '') = ''" for name in _ID_COLUMNS)
_ANY_PADDED = " OR ".join(f"trim({name}, ' ') <> {name}" for name in _ID_COLUMNS)

DELIVERY_QUALITY = f"""
SELECT load_no, count(*) AS row_count,
       count(*) FILTER ({_ANY_MISSING}) AS missing_id,
       count(*) FILTER ({_ANY_PADDED}) AS padded_id,
       count(*) FILTER (revenue IS NULL OR units_sold IS NULL) AS missing_measure,
       count(*) FILTER (units_sold = 0) AS zero_units,
       count(*) FILTER (revenue < 0 OR units_sold < 0) AS negative_measure,
       count(*) FILTER (NOT {IS_VALID_DATE_ID}) AS bad_date_id,
       count(*) - count({CALENDAR_DATE}) AS bad_calendar
FROM source_cars_data GROUP BY load_no
"""

CALENDAR_CONFLICTS = f"""
WITH dated AS (
    SELECT date_id, {CALENDAR_DATE} AS typed FROM source_cars_data WHERE date_id IS NOT NULL
),
winners AS (
    SELECT date_id, typed AS calendar_date FROM dated WHERE typed IS NOT NULL
    GROUP BY date_id, typed
    QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, typed) = 1
)
SELECT date_id, calendar_date, count(DISTINCT typed) AS date_count,
       count(*) FILTER (typed = calendar_date) AS agreeing_rows,
       count(*) FILTER (typed <> calendar_date) AS conflicting_rows,
       count(*) - count(typed) AS invalid_rows
FROM dated LEFT JOIN winners USING (date_id) GROUP BY date_id, calendar_date
"""

SOURCE_WITHOUT_RESENT_ROWS = f"""
SELECT *, count(*) OVER equal_rows - count(*) OVER (PARTITION BY {SALE_COLUMNS_SQL}, load_no) AS resent_copies
FROM source_cars_data WINDOW equal_rows AS (PARTITION BY {SALE_COLUMNS_SQL})
QUALIFY load_no = min(load_no) OVER equal_rows
"""

DEALER_RECONCILIATION = f"""
WITH {DELIVERY_CTES}
SELECT dealer_id, count(*) AS source_rows, count(*) FILTER (on_time) AS fact_rows,
       count(*) FILTER (late) AS late_rows, count(*) - count(date_id) AS undated_rows,
       coalesce(sum(revenue), 0)::BIGINT AS source_revenue,
       coalesce(sum(revenue) FILTER (on_time), 0)::BIGINT AS fact_revenue,
       coalesce(sum(revenue) FILTER (NOT on_time), 0)::BIGINT AS missing_revenue
FROM delivered GROUP BY dealer_id
"""

CATEGORY_MONTHS = f"""
WITH {SILVER}
SELECT sale_year, sale_month, model_category, count(*) AS row_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       (sum(revenue) FILTER (units_sold IS NOT NULL))::DOUBLE
           / nullif(sum(units_sold) FILTER (revenue IS NOT NULL), 0) AS avg_unit_price
FROM silver GROUP BY sale_year, sale_month, model_category
"""

SALES_ROLLUP = f"""
WITH {SILVER}
SELECT (3 - bit_count(grouping(dealer_id, branch_id, model_category)))::INTEGER AS depth,
       dealer_id, branch_id, model_category, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold, count(DISTINCT model_id) AS model_count
FROM silver GROUP BY ROLLUP (dealer_id, branch_id, model_category)
"""

TOP_DEALERS = f"""
WITH {SILVER},
totals AS (
    SELECT sale_year, model_category, dealer_id, sum(revenue)::BIGINT AS revenue FROM silver
    WHERE sale_year IS NOT NULL AND model_id IS NOT NULL AND dealer_id IS NOT NULL
      AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT sale_year, model_category,
       (row_number() OVER (contest ORDER BY revenue DESC, dealer_id))::INTEGER AS dealer_rank,
       dealer_id, dealer_name, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER contest, 0) AS revenue_share
FROM totals JOIN {latest_names_sql("silver", "dealer")} USING (dealer_id)
WINDOW contest AS (PARTITION BY sale_year, model_category)
QUALIFY dealer_rank <= 10
"""

BRANCH_GROWTH = f"""
WITH yearly AS (
    SELECT branch_id, sale_year,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM source_cars_data WHERE branch_id IS NOT NULL AND sale_year IS NOT NULL GROUP BY ALL
)
SELECT y.branch_id, y.sale_year, branch_name, y.revenue, y.units_sold,
       p.revenue AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN (y.revenue - p.revenue)::DOUBLE / p.revenue END AS growth
FROM yearly y
JOIN {latest_names_sql("source_cars_data", "branch")} n ON y.branch_id = n.branch_id
LEFT JOIN yearly p ON p.branch_id = y.branch_id AND p.sale_year = y.sale_year::BIGINT - 1
"""

PRICE_OUTLIERS = f"""
WITH {SILVER}
SELECT model_id, branch_id, dealer_id, date_id, revenue, units_sold, rev_per_unit,
       median(rev_per_unit) OVER (PARTITION BY model_id) AS median_price,
       CASE WHEN rev_per_unit > 5 * median_price THEN 'high'
            WHEN rev_per_unit < median_price / 5 THEN 'low' END AS direction
FROM silver WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
QUALIFY direction IS NOT NULL
"""

HOT_KEYS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS id_column, {name} AS id_value, count(*) AS estimated_rows
FROM source_cars_data WHERE {name} IS NOT NULL
GROUP BY {name} HAVING 100 * count(*) >= (SELECT count(*) FROM source_cars_data)"""
    for name in _ID_COLUMNS
)

EXTRACT_RANGES = """
WITH ranked AS (
    SELECT date_id, row_number() OVER (ORDER BY date_id) AS place, count(*) OVER () AS total
    FROM source_cars_data WHERE date_id IS NOT NULL
),
bounds AS (
    SELECT range_no::INTEGER AS range_no, lag(date_id) OVER (ORDER BY range_no) AS lower_bound,
           date_id AS upper_bound
    FROM generate_series(1, 16) slices(range_no) JOIN ranked ON place = ceil(range_no * total / 16)
)
SELECT *, (SELECT count(*) FROM ranked
           WHERE date_id <= upper_bound AND coalesce(date_id > lower_bound, true)) AS row_count
FROM bounds
"""
