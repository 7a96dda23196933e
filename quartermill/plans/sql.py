"""DuckDB reference queries used in tests to verify the daily pipeline and its steps."""

from quartermill.ingest.sql import DATA_LINES, TEXT
from quartermill.mirror.sql import LISTING_TABLES, SOURCE_MS, SYNC_TABLES
from quartermill.population.sql import DOCUMENT_TABLES, REPLY_TABLES
from quartermill.reports.sql import BEST_YEAR_OF_LINES, CURRENT_FILES, RANK_SERIES_YEARS

DAILY_REFRESH = f"""
WITH {SYNC_TABLES},
passing AS (SELECT folder FROM outcomes GROUP BY folder HAVING NOT bool_or(failed)),
data_files AS (FROM synced_files SEMI JOIN passing USING (folder) WHERE name = 'pr.data.0.Current'),
{DATA_LINES} {BEST_YEAR_OF_LINES}
"""

EXTRACT_LINKS = f"WITH {LISTING_TABLES} FROM links"

FILTER_FILE_NAMES = f"WITH {LISTING_TABLES} FROM file_links WHERE name <> 'pr.txt'"

DISTINCT_FILES = f"WITH {LISTING_TABLES} SELECT DISTINCT folder, name FROM file_links"

FILE_PATHS = f"WITH {LISTING_TABLES} SELECT *, folder || name AS path FROM listed"

RELATIVE_NAME = """
SELECT url, source, if(starts_with(url, source), url[length(source) + 1:], NULL) AS name
FROM remote_files JOIN (SELECT DISTINCT folder, url AS source FROM listing_pages) USING (folder)
"""

HTTP_DATE_MILLIS = f"""
SELECT folder, name, last_modified, {SOURCE_MS} AS modified_ms FROM remote_files
"""

STALE_FILES = f"""
FROM ({HTTP_DATE_MILLIS}) AS r WHERE NOT EXISTS (
    FROM stored_files AS s
    WHERE s.folder = r.folder AND s.name = r.name AND s.modified_ms >= r.modified_ms
)
"""

ORPHAN_FILES = """
SELECT folder, name FROM stored_files WHERE name <> 'index.html'
EXCEPT SELECT folder, name FROM remote_files
"""

PUT_FILES = """
SELECT folder, name, coalesce(error, if(content IS NULL, 'no content', NULL)) AS error
FROM remote_files
"""

DELETE_FILES = f"""
SELECT folder, name, octet_length(content) AS size_bytes, modified_ms
FROM stored_files ANTI JOIN ({ORPHAN_FILES}) USING (folder, name)
"""

DECODE_CONTENT = f"SELECT folder, name, {TEXT} AS text FROM stored_files"

TABLE_NAME = """
SELECT folder, name, 'raw.' || replace(name, '.', '_') AS table_name FROM stored_files
"""

SCAN_TSV = f"""
WITH {CURRENT_FILES}, {DATA_LINES}
SELECT series_id, f[2] AS year, period, f[4] AS value, footnote_codes
FROM data_lines WHERE list_count(f[:5]) > 0
"""

VALID_JSON = """
SELECT reply_id, area, coalesce(json_valid(body), false) AS valid FROM population_replies
"""

SCAN_JSON_DOCUMENT = f"""
WITH {REPLY_TABLES}
SELECT replace(replace(area, '%', '%25'), '/', '%2F') || '_data.json' AS file_name,
    if(json_type(body, 'data') = 'ARRAY', json_array_length(body, 'data'), NULL)::INT AS records
FROM snapshots
"""

EXPLODE_RECORDS = f"WITH {DOCUMENT_TABLES} FROM saved_records"

FILTER_RANGE = f"""
SELECT area, year, population FROM ({EXPLODE_RECORDS}) WHERE year BETWEEN 2013 AND 2018
"""

TRIM_STRINGS = """
SELECT trim(series_id, ' ') AS series_id, year, trim(period, ' ') AS period, value,
    trim(footnote_codes, ' ') AS footnote_codes, released_at
FROM observations
"""

FILTER_EQUALS = (
    f"FROM ({TRIM_STRINGS}) WHERE series_id = 'PRS30006032' AND period = 'Q01'"
)

LEFT_ENRICH = f"""
SELECT o.*, population FROM ({TRIM_STRINGS}) AS o
LEFT JOIN ({EXPLODE_RECORDS}) AS r ON r.area = 'nation' AND r.year = o.year
"""

GROUPED_ARGMAX = f"""
SELECT series_id, period, year, value FROM ({TRIM_STRINGS})
WHERE series_id <> '' AND period <> '' AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY value DESC NULLS LAST, year) = 1
"""

GROUPED_SUM = f"SELECT series_id, year, yearly_sum FROM ({RANK_SERIES_YEARS})"

TOP_PER_GROUP = f"""
SELECT series_id, year, yearly_sum, year_rank AS place
FROM ({RANK_SERIES_YEARS}) WHERE year_rank <= 3
"""

WRITE_TABLE = GROUPED_SUM

WRITE_CSV_REPORT = GROUPED_SUM
