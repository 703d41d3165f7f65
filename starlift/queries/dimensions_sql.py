"""DuckDB reference SQL for the queries in ``dimensions``."""

from starlift.queries.fragments_sql import CATEGORY, DELIVERY_CTES, latest_names_sql

_SOURCE = "source_cars_data"
_FIRST_RUN = "(SELECT * FROM source_cars_data WHERE load_no <= 9)"


def _build_two_load_query(dim: str, attributes: str = "", joins: str = "") -> str:
    return f"""
WITH members AS (
    SELECT {dim}_id, if(min(load_no) <= 9, 1, 2) AS added_in_run
    FROM source_cars_data WHERE {dim}_id IS NOT NULL GROUP BY {dim}_id
),
keyed AS (SELECT *, row_number() OVER (ORDER BY added_in_run, {dim}_id) AS key FROM members)
SELECT {dim}_id, {attributes} added_in_run, key AS dim_{dim}_key,
       CASE WHEN added_in_run = 1 THEN key END AS first_run_key
FROM keyed {joins}
"""


def _build_two_load_query_with_names(dim: str) -> str:
    return _build_two_load_query(
        dim,
        f"newest.{dim}_name, earlier.{dim}_name AS first_run_name,",
        f"""JOIN {latest_names_sql(_SOURCE, dim)} newest USING ({dim}_id)
            LEFT JOIN {latest_names_sql(_FIRST_RUN, dim)} earlier USING ({dim}_id)""",
    )


BRANCHES_AFTER_TWO_LOADS = _build_two_load_query_with_names("branch")
DEALERS_AFTER_TWO_LOADS = _build_two_load_query_with_names("dealer")
MODELS_AFTER_TWO_LOADS = _build_two_load_query(
    "model", f"{CATEGORY} AS model_category,"
)
DATES_AFTER_TWO_LOADS = _build_two_load_query("date")

MERGED_PRIOR_DEALERS = f"""
WITH dealers AS {latest_names_sql(_SOURCE, "dealer")}
SELECT p.dealer_id, dim_dealer_key AS prior_key,
       if(d.dealer_id IS NULL, p.dealer_name, d.dealer_name) AS dealer_name,
       CASE WHEN d.dealer_id IS NULL THEN 'absent'
            WHEN d.dealer_name IS DISTINCT FROM p.dealer_name THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       dim_dealer_key
FROM prior_dim_dealer p LEFT JOIN dealers d ON p.dealer_id = d.dealer_id
UNION ALL
SELECT dealer_id, NULL, dealer_name, 'inserted',
       (SELECT greatest(max(dim_dealer_key), 0) FROM prior_dim_dealer)
           + row_number() OVER (ORDER BY dealer_id)
FROM dealers ANTI JOIN prior_dim_dealer USING (dealer_id)
"""

NEW_BRANCH_KEYS = """
SELECT branch_id,
       (SELECT coalesce(max(dim_branch_key), 0) FROM prior_dim_branch)
           + row_number() OVER (ORDER BY branch_id) AS dim_branch_key
FROM (SELECT DISTINCT branch_id FROM source_cars_data WHERE branch_id IS NOT NULL)
ANTI JOIN prior_dim_branch USING (branch_id)
"""

KNOWN_AND_NEW_BRANCHES = """
SELECT s.branch_id, s.branch_name, dim_branch_key,
       if(dim_branch_key IS NULL, 'new', 'known') AS status, p.branch_name AS stored_name,
       dim_branch_key IS NOT NULL AND s.branch_name IS DISTINCT FROM p.branch_name AS name_differs
FROM (SELECT DISTINCT branch_id, branch_name FROM source_cars_data) s
LEFT JOIN prior_dim_branch p ON s.branch_id = p.branch_id
"""

BRANCH_KEY_MAP = f"""
WITH survivors AS (
    SELECT * FROM prior_dim_branch
    QUALIFY dim_branch_key = min(dim_branch_key) OVER (PARTITION BY branch_id)
)
SELECT p.dim_branch_key, p.branch_id,
       CASE WHEN p.branch_id IS NULL THEN 'dropped'
            WHEN p.dim_branch_key = s.dim_branch_key THEN 'kept' ELSE 'merged' END AS outcome,
       s.dim_branch_key AS surviving_key,
       if(c.branch_id IS NULL, s.branch_name, c.branch_name) AS surviving_name
FROM prior_dim_branch p
LEFT JOIN survivors s ON p.branch_id = s.branch_id
LEFT JOIN {latest_names_sql(_SOURCE, "branch")} c ON p.branch_id = c.branch_id
"""

INTEGRITY_AUDIT = " UNION ALL ".join(f"""
SELECT '{dim}' AS dimension, count(*) AS stored_rows,
       count(*) - count({dim}_id) AS null_id_rows,
       (SELECT count({dim}_id) FROM (
           SELECT {dim}_id FROM prior_dim_{dim}
           GROUP BY ALL HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count({dim}_id) FROM prior_dim_{dim}
           ANTI JOIN source_cars_data USING ({dim}_id)) AS unused_rows,
       (SELECT count({dim}_id) FROM source_cars_data
           ANTI JOIN prior_dim_{dim} USING ({dim}_id)) AS unmatched_sales,
       (SELECT count(*) FROM source_cars_data LEFT JOIN prior_dim_{dim} USING ({dim}_id))
           - (SELECT count(*) FROM source_cars_data) AS extra_fact_rows
FROM prior_dim_{dim}""" for dim in ("branch", "dealer"))

INCREMENTAL_AND_REBUILT_BRANCHES = f"""
WITH {DELIVERY_CTES}
SELECT r.branch_id, r.branch_name AS rebuilt_name, i.branch_name AS incremental_name,
       CASE WHEN i.branch_id IS NULL THEN 'missing'
            WHEN r.branch_name IS DISTINCT FROM i.branch_name THEN 'other_name'
            ELSE 'same' END AS status
FROM {latest_names_sql(_SOURCE, "branch")} r
LEFT JOIN {latest_names_sql("(SELECT * FROM delivered WHERE on_time)", "branch")} i
    ON r.branch_id = i.branch_id
"""

NAME_CONFLICTS = " UNION ALL ".join(
    f"""
SELECT '{dim}' AS dimension, {dim}_id AS member_id,
       count(DISTINCT s.{dim}_name) + max((s.{dim}_name IS NULL)::INTEGER) AS name_count,
       count(*) AS row_count, c.{dim}_name AS current_name,
       count(*) FILTER (s.{dim}_name IS DISTINCT FROM c.{dim}_name) AS other_name_rows
FROM source_cars_data s JOIN {latest_names_sql(_SOURCE, dim)} c USING ({dim}_id)
GROUP BY {dim}_id, c.{dim}_name HAVING name_count > 1""" for dim in ("branch", "dealer")
)

DEALER_NAME_PERIODS = """
WITH daily AS (
    SELECT dealer_id, date_id, dealer_name FROM source_cars_data
    WHERE dealer_id IS NOT NULL AND date_id IS NOT NULL AND dealer_name IS NOT NULL
    GROUP BY dealer_id, date_id, dealer_name
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id, date_id ORDER BY count(*) DESC, dealer_name DESC) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY dealer_name IS DISTINCT FROM
        lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY date_id)
)
SELECT dealer_id, (row_number() OVER by_date)::INTEGER AS version_no, dealer_name,
       date_id AS valid_from, lead(date_id) OVER by_date AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY dealer_id ORDER BY date_id)
"""

DEALER_GROUPS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT dealer_id, dealer_name FROM source_cars_data
    WHERE dealer_id <> '' AND dealer_name <> ''
),
links AS (
    SELECT a.dealer_id AS one, b.dealer_id AS other FROM names a JOIN names b USING (dealer_name)
),
reach(dealer_id, reached) AS (
    SELECT DISTINCT dealer_id, dealer_id FROM source_cars_data WHERE dealer_id IS NOT NULL
    UNION
    SELECT dealer_id, other FROM reach JOIN links ON reached = one
),
members AS (SELECT dealer_id, min(reached) AS group_id FROM reach GROUP BY dealer_id),
totals AS (
    SELECT group_id, count(DISTINCT dealer_id) AS group_size, sum(revenue)::BIGINT AS group_revenue
    FROM members JOIN source_cars_data USING (dealer_id) GROUP BY group_id
)
SELECT dealer_id, group_id, group_size, group_revenue FROM members JOIN totals USING (group_id)
"""
