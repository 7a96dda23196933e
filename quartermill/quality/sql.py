"""DuckDB SQL equivalents of the data quality checks, used as reference queries in tests."""

from quartermill.ingest.sql import DATA_LINES
from quartermill.series.sql import POINT_TABLES

VALIDATE_OBSERVATIONS = """
SELECT o.*,
    CASE WHEN coalesce(trim(o.series_id, ' '), '') = '' THEN 'no_series'
        WHEN c.series_id IS NULL THEN 'unknown_series'
        WHEN year IS NULL OR year < 1900 OR year > year(released_at) THEN 'bad_year'
        WHEN period IS NULL OR NOT regexp_full_match(period, ' *Q0[1-5] *') THEN 'bad_period'
        WHEN value IS NULL THEN 'no_value' END AS reason
FROM observations AS o LEFT JOIN series_catalog AS c ON c.series_id = trim(o.series_id, ' ')
WHERE reason IS NOT NULL
"""

PUBLISH_CLEAN_OBSERVATIONS = f"""
WITH {POINT_TABLES}
SELECT series_id, year, period, value, footnote_codes, released_at,
    count(*) OVER cell AS source_rows
FROM keyed WINDOW cell AS (PARTITION BY series_id, year, period)
QUALIFY row_number() OVER (
    cell ORDER BY released_at DESC, value DESC NULLS LAST, footnote_codes DESC NULLS LAST
) = 1
"""

CONFLICTING_OBSERVATIONS = f"""
WITH {POINT_TABLES}
SELECT series_id, year, period, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value,
    count(DISTINCT (released_at, value)) > count(DISTINCT released_at) AS within_release
FROM keyed WHERE value IS NOT NULL GROUP BY series_id, year, period HAVING distinct_values > 1
"""

ANNUAL_AVERAGE_CHECK = f"""
WITH {POINT_TABLES},
years AS (
    SELECT series_id, year, sum(figure) FILTER (period = 'Q05') AS annual,
        sum(figure) FILTER (period <> 'Q05') * 0.25 AS mean
    FROM latest_values JOIN series_catalog USING (series_id)
    WHERE unit IN ('index', 'level') AND period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')
    GROUP BY series_id, year HAVING count(*) = 5
)
SELECT series_id, year, annual::DOUBLE AS annual_value, mean::DOUBLE AS quarter_mean,
    (annual - mean)::DOUBLE AS difference
FROM years WHERE abs(annual - mean) > 0.001
"""

PERCENT_CHANGE_CHECK = f"""
WITH {POINT_TABLES}
SELECT p.series_id, i.series_id AS index_series_id, p.year, p.period, p.value AS published,
    100 * (if(p.unit = 'yoy', i.value / year_ago, pow(i.value / quarter_ago, 4)) - 1) AS computed
FROM points AS p JOIN compared AS i USING (family_id, q)
WHERE p.unit IN ('yoy', 'qoq') AND i.unit = 'index' AND i.value > 0
    AND if(p.unit = 'yoy', year_ago, quarter_ago) > 0 AND abs(published - computed) > 0.0501
"""

ROBUST_OUTLIERS = f"""
WITH {POINT_TABLES},
centred AS (
    SELECT *, median(figure::DECIMAL(24, 6)) OVER (PARTITION BY series_id) AS middle
    FROM points QUALIFY count(*) OVER (PARTITION BY series_id) >= 12
),
scaled AS (
    SELECT *, median(abs(figure - middle)) OVER (PARTITION BY series_id) AS spread FROM centred
)
SELECT series_id, year, period, value, middle::DOUBLE AS median_value, spread::DOUBLE AS mad,
    (figure - middle)::DOUBLE / spread::DOUBLE AS score
FROM scaled WHERE spread > 0 AND abs(figure - middle) > 8 * spread
"""

LOAD_RECONCILIATION = f"""
WITH data_files AS (FROM stored_files WHERE starts_with(name, 'pr.data.')),
{DATA_LINES}, {POINT_TABLES},
figures AS (
    SELECT folder, name, EXISTS (
        FROM keyed AS k WHERE k.series_id = d.series_id AND k.year = d.year
            AND k.period = d.period AND k.figure = d.value
    ) AS loaded
    FROM data_lines AS d
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
)
SELECT folder, name, count(*) AS figures, count(*) FILTER (NOT loaded) AS unloaded
FROM figures GROUP BY folder, name
"""

FOOTNOTE_USAGE = """
WITH codes AS (
    SELECT nullif(trim(series_id, ' '), '') AS series_id, year,
        unnest(list_distinct([trim(c, ' ') FOR c IN string_split(footnote_codes, ',')])) AS code
    FROM observations
)
SELECT code, year, label, count(*) AS row_count, count(DISTINCT series_id) AS series_count
FROM codes LEFT JOIN (FROM code_labels WHERE kind = 'footnote') USING (code)
WHERE code <> '' GROUP BY ALL
"""
