"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from quartermill.ingest.sql import DATA_LINES
from quartermill.population.sql import REPLY_TABLES
from quartermill.revisions.sql import BEST_YEAR_OF_CELLS, LAST_NOTICES
from quartermill.series.sql import POINT_TABLES
from quartermill.transfers.sql import ATTEMPTS

REFRESH_REPORTS_ON_ARRIVAL = f"""
WITH {REPLY_TABLES}, {POINT_TABLES},
kept AS (FROM reply_records WHERE year BETWEEN 2013 AND 2018),
headline AS (FROM trimmed WHERE series_id = 'PRS30006032' AND period = 'Q01')
SELECT reply_id, statistics.*, joined.*,
    (SELECT count(DISTINCT series_id) FROM dated) AS best_year_rows
FROM replies AS r,
    LATERAL (
        SELECT avg(population) AS mean_population, stddev_samp(population) AS std_population
        FROM kept WHERE kept.reply_id = r.reply_id
    ) AS statistics,
    LATERAL (
        SELECT count(*) AS joined_rows, count(population) AS matched_rows
        FROM headline LEFT JOIN (FROM kept WHERE kept.reply_id = r.reply_id) USING (year)
    ) AS joined
WHERE area = 'nation' AND valid
"""

STREAM_INGEST_DATA_FILES = f"""
WITH data_files AS (
    SELECT folder, name, content FROM remote_files
    WHERE starts_with(name, 'pr.data.') AND error IS NULL AND content IS NOT NULL
),
{DATA_LINES},
judged AS (
    SELECT *, series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
        AND value IS NOT NULL AS sound
    FROM data_lines
)
SELECT folder, name, count(*) FILTER (sound) AS accepted, count(*) FILTER (NOT sound) AS rejected,
    (sum(value) FILTER (sound))::DOUBLE AS value_sum
FROM data_files LEFT JOIN judged USING (folder, name) GROUP BY folder, name
"""

STREAM_CURRENT_VALUES = f"""
WITH {LAST_NOTICES}
SELECT series_id, year, period, value, footnote_codes, revision_id, released_at
FROM last_notices WHERE NOT withdrawn
"""

STREAM_BEST_YEAR = BEST_YEAR_OF_CELLS.format(cells=f"({STREAM_CURRENT_VALUES})")

STREAM_REVISION_ALERTS = f"""
WITH {POINT_TABLES}
SELECT DISTINCT revision_id, series_id, year, period, n.value, loaded.value AS loaded_value
FROM revisions AS n JOIN latest_values AS loaded USING (series_id, year, period)
WHERE NOT withdrawn AND abs(n.value::DECIMAL(18, 3) - figure) > greatest(1, 0.02 * abs(figure))
"""

STREAM_RELEASE_SESSIONS = """
WITH pauses AS (
    SELECT *, released_at - lag(released_at) OVER (PARTITION BY series_id ORDER BY released_at)
        > INTERVAL 30 MINUTE AS paused
    FROM (SELECT DISTINCT * FROM revisions)
),
sessions AS (
    SELECT *, sum(if(paused, 1, 0)) OVER (PARTITION BY series_id ORDER BY released_at) AS session
    FROM pauses
)
SELECT series_id, min(released_at) AS first_at, max(released_at) AS last_at, count(*) AS notices,
    count(DISTINCT (year, period)) AS cells
FROM sessions GROUP BY series_id, session
"""

STREAM_DAILY_REVISION_COUNTS = """
SELECT released_at::DATE AS release_date, count(DISTINCT revision_id) AS notices,
    count(*) - notices AS redeliveries,
    count(DISTINCT revision_id) FILTER (withdrawn) AS withdrawals,
    count(DISTINCT revision_id) FILTER (received_at > released_at + INTERVAL 1 HOUR)
        AS late_notices
FROM revisions GROUP BY release_date
"""

STREAM_HOST_FAILURE_WINDOWS = f"""
WITH {ATTEMPTS},
windows AS (
    SELECT host, failed,
        time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM attempts WHERE phase = 'import'
)
SELECT host, window_start, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    failures / count(*) AS failure_rate
FROM windows GROUP BY host, window_start
"""

STREAM_FAILURE_RECOVERY = f"""
WITH {ATTEMPTS}
SELECT attempt_id, folder, name, started_at AS failed_at,
    (
        SELECT min(s.started_at) FROM attempts AS s
        WHERE s.phase = 'import' AND NOT s.failed AND s.folder = f.folder AND s.name = f.name
            AND s.started_at > f.started_at AND s.started_at <= f.started_at + INTERVAL 1 HOUR
    ) AS recovered_at
FROM attempts AS f WHERE phase = 'import' AND failed
"""
