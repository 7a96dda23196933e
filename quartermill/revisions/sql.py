"""DuckDB reference SQL that the tests use to validate the revision queries."""

from quartermill.quality.sql import PUBLISH_CLEAN_OBSERVATIONS

LAST_NOTICES = """
last_notices AS (
    FROM revisions QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period ORDER BY released_at DESC, revision_id DESC
    ) = 1
)"""

MERGE_TABLES = f"""{LAST_NOTICES},
base AS ({PUBLISH_CLEAN_OBSERVATIONS}),
applied AS (
    SELECT n.* FROM last_notices AS n LEFT JOIN base USING (series_id, year, period)
    WHERE base.released_at IS NULL OR base.released_at <= n.released_at
),
merged AS (
    SELECT series_id, year, period, value, released_at, 'revision' AS origin
    FROM applied WHERE NOT withdrawn
    UNION ALL
    SELECT series_id, year, period, value, released_at, 'base'
    FROM base ANTI JOIN applied USING (series_id, year, period)
)"""

BEST_YEAR_OF_CELLS = """
SELECT series_id, year, sum(value::DECIMAL(18, 3))::DOUBLE AS yearly_sum
FROM {cells} WHERE value IS NOT NULL GROUP BY series_id, year
QUALIFY row_number() OVER (
    PARTITION BY series_id ORDER BY sum(value::DECIMAL(18, 3)) DESC, year
) = 1
"""

MERGE_REVISIONS = f"WITH {MERGE_TABLES} FROM merged"

INCREMENTAL_BEST_YEAR = f"""
WITH {MERGE_TABLES}
SELECT series_id, a.year AS old_year, a.yearly_sum AS old_sum, b.year AS new_year,
    b.yearly_sum AS new_sum,
    old_year IS DISTINCT FROM new_year OR old_sum IS DISTINCT FROM new_sum AS changed
FROM (SELECT DISTINCT series_id FROM revisions)
LEFT JOIN ({BEST_YEAR_OF_CELLS.format(cells="base")}) AS a USING (series_id)
LEFT JOIN ({BEST_YEAR_OF_CELLS.format(cells="merged")}) AS b USING (series_id)
"""

REVISION_HISTORY = """
WITH counted AS (
    SELECT *, if(withdrawn, 'withdrawn', coalesce(value::DECIMAL(18, 3)::VARCHAR, 'none')) AS state
    FROM revisions QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period, released_at ORDER BY revision_id DESC
    ) = 1
),
changes AS (
    FROM counted QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY series_id, year, period ORDER BY released_at
    )
)
SELECT series_id, year, period, released_at AS valid_from,
    lead(released_at) OVER (PARTITION BY series_id, year, period ORDER BY released_at) AS valid_to,
    value, revision_id
FROM changes QUALIFY NOT withdrawn
"""

OBSERVATIONS_AS_OF = """
WITH candidates AS (
    SELECT * REPLACE (trim(series_id, ' ') AS series_id, trim(period, ' ') AS period)
    FROM (FROM observations UNION ALL BY NAME FROM revisions)
    WHERE greatest(released_at, received_at) < TIMESTAMP '2025-09-20 02:00:00'
)
SELECT series_id, year, period, value, released_at FROM candidates
WHERE series_id <> '' AND period <> '' AND year IS NOT NULL
QUALIFY withdrawn IS NOT true AND row_number() OVER (
    PARTITION BY series_id, year, period
    ORDER BY released_at DESC, revision_id DESC NULLS LAST, value DESC NULLS LAST
) = 1
"""

REVISION_SIZE_STATS = """
WITH moves AS (
    SELECT series_id, first(value ORDER BY released_at, revision_id)::DECIMAL(18, 3) AS a,
        last(value ORDER BY released_at, revision_id)::DECIMAL(18, 3) AS b
    FROM (SELECT DISTINCT * FROM revisions) WHERE NOT withdrawn AND value IS NOT NULL
    GROUP BY series_id, year, period HAVING count(*) > 1
)
SELECT series_id, count(*) AS cells, avg(b - a) AS mean_revision,
    avg(abs(b - a)) AS mean_abs_revision, max(abs(b - a))::DOUBLE AS max_abs_revision,
    count(*) FILTER (sign(a) * sign(b) < 0) AS sign_flips
FROM moves GROUP BY series_id
"""
