"""DuckDB SQL reference implementations of the catalog queries, used in tests."""

from quartermill.series.sql import POINT_TABLES

CATALOG_COVERAGE = f"""
WITH {POINT_TABLES}
SELECT series_id, count(year) AS row_count, min(year) AS first_year, max(year) AS last_year,
    CASE WHEN family_id IS NULL THEN 'unlisted'
        WHEN row_count = 0 THEN 'no_data'
        WHEN begin_year IS NULL OR end_year IS NULL THEN 'span_unknown'
        WHEN begin_year <> first_year OR end_year <> last_year THEN 'span_differs'
        ELSE 'ok' END AS status
FROM dated FULL JOIN series_catalog USING (series_id)
GROUP BY series_id, family_id, begin_year, end_year
"""

SECTOR_ROLLUP = f"""
WITH RECURSIVE {POINT_TABLES},
above(sector_id, ancestor, next) AS (
    SELECT sector_id, sector_id, parent_id FROM sectors
    UNION
    SELECT above.sector_id, s.sector_id, s.parent_id
    FROM above JOIN sectors AS s ON s.sector_id = above.next
)
SELECT ancestor AS sector_id, measure_code, year, period, count(*) AS series_count,
    sum(figure)::DOUBLE AS total
FROM points JOIN above USING (sector_id) WHERE unit = 'level'
GROUP BY ancestor, measure_code, year, period
"""

SERIES_LINEAGE = """
WITH RECURSIVE walks(series_id, path, next) AS (
    SELECT series_id, [series_id], replaced_by FROM series_catalog
    UNION ALL
    SELECT walks.series_id, list_append(path, next), replaced_by
    FROM walks JOIN series_catalog AS c ON c.series_id = next WHERE NOT list_contains(path, next)
)
SELECT series_id,
    CASE WHEN list_contains(path, next) THEN 'loop' WHEN next IS NOT NULL THEN 'dangling'
        WHEN len(path) = 1 THEN 'current' ELSE 'replaced' END AS status,
    if(status = 'loop', NULL, path[-1]) AS final_series_id,
    if(status = 'loop', NULL, len(path) - 1)::INT AS hops
FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY series_id)
"""

SPLICE_REPLACED_SERIES = f"""
WITH RECURSIVE {POINT_TABLES},
positive AS (FROM points WHERE unit = 'index' AND value > 0),
ratios AS MATERIALIZED (
    SELECT a.series_id, a.replaced_by, sum(b.figure)::DOUBLE / sum(a.figure)::DOUBLE AS ratio
    FROM positive AS a JOIN positive AS b ON b.series_id = a.replaced_by AND b.q = a.q
    GROUP BY ALL
),
walks(series_id, path, next, factor) AS (
    SELECT series_id, [series_id], replaced_by, ratio FROM ratios
    UNION ALL
    SELECT walks.series_id, list_append(path, next), replaced_by, factor * ratio
    FROM walks JOIN ratios ON ratios.series_id = next WHERE NOT list_contains(path, next)
)
SELECT series_id, next AS final_series_id, len(path)::INT AS links, factor
FROM walks WHERE next NOT IN (SELECT series_id FROM ratios)
"""
