"""DuckDB reference queries that the tests use to verify the exact model results."""

from quartermill.series.sql import POINT_TABLES

COMOVING_SERIES_GROUPS = f"""
WITH RECURSIVE {POINT_TABLES},
decade AS MATERIALIZED (
    FROM points WHERE unit = 'index' AND year BETWEEN 2015 AND 2024
    WINDOW series AS (PARTITION BY series_id)
    QUALIFY count(*) OVER series = 40 AND min(value) OVER series < max(value) OVER series
),
links AS MATERIALIZED (
    SELECT a.series_id AS member, b.series_id AS partner
    FROM decade AS a JOIN decade AS b USING (sector_id, q)
    GROUP BY ALL HAVING corr(a.value, b.value) >= 0.98
),
reach(series_id, member) AS (
    SELECT DISTINCT series_id, series_id FROM decade
    UNION
    SELECT series_id, partner FROM reach JOIN links USING (member)
)
SELECT series_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY series_id
"""
