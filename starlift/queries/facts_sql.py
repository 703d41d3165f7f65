"""DuckDB SQL equivalents of the queries in ``facts``."""

from starlift.queries.fragments_sql import UNIT_PRICE

_ID_COLUMNS = "model_id, branch_id, dealer_id, date_id"
_ALL_IDS_NOT_NULL = "(model_id || branch_id || dealer_id || date_id) IS NOT NULL"

_DENSE_KEYS = ", ".join(
    f"CASE WHEN {dimension}_id IS NOT NULL"
    f" THEN dense_rank() OVER (ORDER BY {dimension}_id NULLS LAST) END AS dim_{dimension}_key"
    for dimension in ("model", "branch", "dealer", "date")
)

KEYED_FACTS = f"""
SELECT revenue, units_sold, {UNIT_PRICE} AS rev_per_unit, {_DENSE_KEYS}, {_ID_COLUMNS}
FROM source_cars_data
"""

MERGED_FACTS = f"""
WITH stored AS (SELECT * FROM source_cars_data WHERE load_no <= 9),
later AS (SELECT * FROM source_cars_data WHERE load_no > 9),
corrections AS (
    SELECT * FROM later WHERE {_ALL_IDS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY {_ID_COLUMNS}
        ORDER BY load_no DESC, revenue DESC NULLS LAST, units_sold DESC NULLS LAST) = 1
),
merged AS (
    SELECT {_ID_COLUMNS}, revenue, units_sold FROM stored ANTI JOIN corrections USING ({_ID_COLUMNS})
    UNION ALL
    SELECT {_ID_COLUMNS}, c.revenue, c.units_sold FROM corrections c LEFT JOIN stored USING ({_ID_COLUMNS})
    UNION ALL
    SELECT {_ID_COLUMNS}, revenue, units_sold FROM later WHERE NOT {_ALL_IDS_NOT_NULL}
)
SELECT *, {UNIT_PRICE} AS rev_per_unit FROM merged
"""

DUPLICATE_MERGE_KEYS = f"""
SELECT {_ID_COLUMNS}, count(*) AS row_count, count(DISTINCT [revenue, units_sold]) AS versions,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM source_cars_data WHERE {_ALL_IDS_NOT_NULL} GROUP BY {_ID_COLUMNS} HAVING count(*) > 1
"""

SALES_WITH_PRIOR_KEYS = """
WITH keyed AS (
    SELECT branch_id, dealer_id, date_id, revenue, units_sold,
           (SELECT min(dim_branch_key) FROM prior_dim_branch p WHERE p.branch_id = s.branch_id)
               AS dim_branch_key,
           (SELECT min(dim_dealer_key) FROM prior_dim_dealer p WHERE p.dealer_id = s.dealer_id)
               AS dim_dealer_key
    FROM source_cars_data s
)
SELECT *, CASE WHEN dim_branch_key IS NULL THEN if(dim_dealer_key IS NULL, 'both', 'branch')
               ELSE if(dim_dealer_key IS NULL, 'dealer', 'none') END AS unmatched
FROM keyed
"""

FACT_MONTHS = """
SELECT sale_year, sale_month, count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue,
       count(*) FILTER (load_no > 11) AS added_rows, max(load_no) > 11 AS refreshed
FROM source_cars_data GROUP BY sale_year, sale_month
"""


def _build_key_map_query(dimension: str) -> str:
    return f"""(
    SELECT dim_{dimension}_key,
           CASE WHEN {dimension}_id IS NOT NULL
                THEN min(dim_{dimension}_key) OVER (PARTITION BY {dimension}_id) END AS survivor,
           CASE WHEN {dimension}_id IS NULL THEN 'dropped'
                WHEN survivor = dim_{dimension}_key THEN 'kept' ELSE 'merged' END AS outcome
    FROM prior_dim_{dimension}
)"""


REKEYED_FACTS = f"""
SELECT b.survivor AS dim_branch_key, d.survivor AS dim_dealer_key, model_id, date_id, revenue,
       units_sold, f.dim_branch_key AS old_branch_key, f.dim_dealer_key AS old_dealer_key,
       if(f.dim_branch_key IS NULL, 'no_key', coalesce(b.outcome, 'orphan')) AS branch_outcome,
       if(f.dim_dealer_key IS NULL, 'no_key', coalesce(d.outcome, 'orphan')) AS dealer_outcome
FROM prior_fact_sales f
LEFT JOIN {_build_key_map_query("branch")} b USING (dim_branch_key)
LEFT JOIN {_build_key_map_query("dealer")} d USING (dim_dealer_key)
"""
