"""DuckDB reference queries that the tests use to verify the transfer log reports."""

ATTEMPTS = (
    "attempts AS (SELECT DISTINCT *, error IS NOT NULL AS failed FROM transfer_log)"
)

FAILURE_SUMMARY = f"""
WITH {ATTEMPTS}
SELECT run_id, phase, count(*) AS attempts, count(error) AS failures,
    string_agg(error, ', ' ORDER BY error) AS message
FROM attempts GROUP BY run_id, phase HAVING failures > 0
"""

SYNC_RUN_OUTCOMES = f"""
WITH {ATTEMPTS}
SELECT run_id, min(started_at) AS started_at,
    max(started_at + to_milliseconds(coalesce(duration_ms, 0))) AS ended_at,
    count(*) AS attempts, count(error) AS failures,
    coalesce(sum(bytes_copied) FILTER (NOT failed), 0)::BIGINT AS bytes_copied,
    CASE WHEN bool_or(failed AND phase = 'import') THEN 'import_failed'
        WHEN bool_or(failed AND phase = 'delete') THEN 'delete_failed'
        WHEN bool_or(failed AND phase = 'index') THEN 'index_failed'
        WHEN bool_or(phase = 'index') THEN 'complete' ELSE 'unfinished' END AS outcome
FROM attempts GROUP BY run_id
"""

REDUNDANT_UPLOADS = f"""
WITH {ATTEMPTS},
copies AS (
    SELECT *, source_ms IS NOT NULL AND row_number() OVER (
        PARTITION BY folder, name, source_ms ORDER BY started_at, attempt_id
    ) > 1 AS again
    FROM attempts WHERE phase = 'import' AND NOT failed AND bytes_copied IS NOT NULL
)
SELECT folder, count(*) AS uploads, count(*) FILTER (again) AS redundant,
    sum(if(again, bytes_copied, 0))::BIGINT AS redundant_bytes
FROM copies GROUP BY folder
"""

TRANSFER_OUTAGES = f"""
WITH {ATTEMPTS},
stretches AS (
    SELECT *, sum(if(failed, 0, 1)) OVER file AS stretch, lead(started_at) OVER file AS next_at
    FROM attempts WHERE phase = 'import'
    WINDOW file AS (PARTITION BY folder, name ORDER BY started_at, attempt_id)
)
SELECT first(attempt_id ORDER BY started_at, attempt_id) AS first_attempt_id, folder, name,
    min(started_at) AS began_at, count(*) AS failures,
    if(count(next_at) = count(*), max(next_at), NULL) AS recovered_at
FROM stretches WHERE failed GROUP BY folder, name, stretch
"""
