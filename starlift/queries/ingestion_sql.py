"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from starlift.queries.fragments_sql import FEED_RECORDS, SALE_COLUMNS_SQL

SALES_FROM_VALID_FILES = (
    f"WITH {FEED_RECORDS} SELECT file_name, {SALE_COLUMNS_SQL} FROM whole_files"
)

FILE_LEDGER = f"""
WITH {FEED_RECORDS}
SELECT file_name,
       CASE WHEN h.header_ok IS NOT TRUE THEN 'bad_header'
            WHEN count(reason) > 0 THEN 'bad_records' ELSE 'ok' END AS status,
       count(line_no) AS record_count,
       CASE WHEN h.header_ok THEN count(reason) END AS bad_records,
       CASE WHEN h.header_ok THEN min(line_no) FILTER (reason IS NOT NULL) END AS first_bad_line
FROM (SELECT DISTINCT file_name FROM car_feed_lines)
LEFT JOIN headers h USING (file_name)
LEFT JOIN feed_records USING (file_name)
GROUP BY file_name, h.header_ok
"""

QUARANTINED_RECORDS = f"""
WITH {FEED_RECORDS}
SELECT file_name, line_no, reason, CASE WHEN reason = 'number' THEN misfit END AS bad_column,
       line_text
FROM feed_records WHERE reason IS NOT NULL
"""

FILES_WITH_ORIGINALS = """
WITH files AS (
    SELECT file_name, list((line_no, line_text) ORDER BY line_no) AS lines
    FROM car_feed_lines GROUP BY file_name
)
SELECT file_name, len(lines) AS line_count,
       min(file_name) OVER (PARTITION BY lines) AS original_file,
       file_name <> original_file AS is_resent
FROM files
"""
