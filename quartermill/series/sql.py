"""DuckDB reference SQL that the tests use to validate the series queries."""

POINT_TABLES = """
trimmed AS (
    SELECT nullif(trim(series_id, ' '), '') AS series_id, year,
        nullif(trim(period, ' '), '') AS period, value, value::DECIMAL(18, 3) AS figure,
        nullif(trim(footnote_codes, ' '), '') AS footnote_codes, released_at
    FROM observations
),
dated AS (FROM trimmed WHERE series_id IS NOT NULL AND year IS NOT NULL),
keyed AS (FROM dated WHERE period IS NOT NULL),
latest_values AS (
    FROM keyed WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period ORDER BY released_at DESC, value DESC
    ) = 1
),
points AS (
    SELECT *, year::BIGINT * 4 + list_position(['Q01', 'Q02', 'Q03', 'Q04'], period) - 1 AS q
    FROM latest_values LEFT JOIN series_catalog USING (series_id)
    WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
),
compared AS (
    SELECT p.*, a.value AS quarter_ago, b.value AS year_ago
    FROM points AS p
    LEFT JOIN points AS a ON a.series_id = p.series_id AND a.q = p.q - 1
    LEFT JOIN points AS b ON b.series_id = p.series_id AND b.q = p.q - 4
)"""

SERIES_GROWTH_RATES = f"""
WITH {POINT_TABLES}
SELECT series_id, year, period, value,
    CASE WHEN year_ago > 0 THEN 100 * (value / year_ago - 1) END AS yoy_pct,
    CASE WHEN quarter_ago > 0 THEN 100 * (pow(value / quarter_ago, 4) - 1) END AS qoq_annual_pct
FROM compared WHERE unit IN ('index', 'level')
"""

DECLINE_SPELLS = f"""
WITH {POINT_TABLES},
spells AS (
    SELECT *, sum(if(value < quarter_ago, 0, 1)) OVER (PARTITION BY series_id ORDER BY q) AS spell
    FROM compared WHERE unit = 'index'
)
SELECT series_id, arg_min(year, q) AS start_year, arg_min(period, q) AS start_period,
    count(*)::INT AS quarters, arg_min(quarter_ago, q) AS peak_value,
    arg_max(value, q) AS trough_value
FROM spells WHERE value < quarter_ago GROUP BY series_id, spell HAVING count(*) >= 2
"""

DIFFUSION_INDEX = f"""
WITH {POINT_TABLES}
SELECT measure_code, year, period, count(*) FILTER (value > year_ago) AS rising,
    count(*) FILTER (value = year_ago) AS flat, count(*) FILTER (value < year_ago) AS falling,
    100 * (rising + flat / 2) / (rising + flat + falling) AS diffusion
FROM compared WHERE unit = 'index' AND year_ago IS NOT NULL GROUP BY measure_code, year, period
"""

SERIES_GAPS = f"""
WITH {POINT_TABLES},
gaps AS (
    SELECT series_id, q + 1 AS a, lead(q) OVER (PARTITION BY series_id ORDER BY q) - 1 AS b
    FROM points
)
SELECT series_id, floor(a / 4)::INT AS from_year, 'Q0' || ((a & 3) + 1) AS from_period,
    floor(b / 4)::INT AS to_year, 'Q0' || ((b & 3) + 1) AS to_period,
    b - a + 1 AS missing_quarters
FROM gaps WHERE a <= b
"""

FILL_SERIES_GAPS = f"""
WITH {POINT_TABLES},
gaps AS (
    SELECT series_id, q, figure AS a, lead(figure) OVER along AS b, lead(q) OVER along - q - 1 AS n
    FROM points WINDOW along AS (PARTITION BY series_id ORDER BY q)
)
SELECT series_id, year, period, value, false AS filled FROM points
UNION ALL
SELECT series_id, floor((q + k) / 4)::INT, 'Q0' || (((q + k) & 3) + 1),
    (a * (n + 1 - k) + b * k)::DOUBLE / (n + 1), true
FROM (SELECT *, unnest(generate_series(1, n)) AS k FROM gaps WHERE n BETWEEN 1 AND 8)
"""

MOVING_AVERAGES = f"""
WITH {POINT_TABLES}
SELECT series_id, year, period, value,
    if(count(*) OVER one_year = 4, (sum(figure) OVER one_year)::DOUBLE / 4, NULL) AS mean_4q,
    (count(*) OVER five_years)::INT AS points_20q,
    (sum(figure) OVER five_years)::DOUBLE / count(*) OVER five_years AS mean_20q
FROM points
WINDOW one_year AS (PARTITION BY series_id ORDER BY q RANGE 3 PRECEDING),
    five_years AS (PARTITION BY series_id ORDER BY q RANGE 19 PRECEDING)
"""

REBASE_INDEXES = f"""
WITH {POINT_TABLES},
bases AS (
    SELECT series_id, sum(figure)::DOUBLE / 4 AS base FROM points WHERE year = 2018
    GROUP BY series_id HAVING count(*) = 4 AND sum(figure) > 0
)
SELECT series_id, year, period, value, 100 * value / base AS rebased
FROM points LEFT JOIN bases USING (series_id) WHERE unit = 'index'
"""

SEASONAL_FACTORS = f"""
WITH {POINT_TABLES},
usable AS (FROM points WHERE value > 0 AND seasonal = 'U' AND unit IN ('index', 'level')),
centred AS (
    SELECT p.series_id, p.period,
        8 * p.value / sum(n.value * if(abs(n.q - p.q) = 2, 1, 2)) AS ratio
    FROM usable AS p JOIN usable AS n ON n.series_id = p.series_id AND abs(n.q - p.q) <= 2
    GROUP BY p.series_id, p.period, p.q, p.value HAVING count(*) = 5
),
means AS (
    SELECT series_id, period, count(*) AS ratios, avg(ratio) AS mean
    FROM centred GROUP BY ALL HAVING count(*) >= 2
)
SELECT series_id, period, ratios, mean / avg(mean) OVER (PARTITION BY series_id) AS factor
FROM means QUALIFY count(*) OVER (PARTITION BY series_id) = 4
"""

SERIES_TREND_MODELS = f"""
WITH {POINT_TABLES},
logs AS (
    SELECT series_id, value, ln(value) AS y, q / 4 - 2010 AS x FROM points
    WHERE value > 0 AND year BETWEEN 1995 AND 2025 AND unit IN ('index', 'level')
)
SELECT series_id, count(*) AS points, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM logs GROUP BY series_id HAVING count(*) >= 8 AND count(DISTINCT value) > 1
"""

STRUCTURAL_BREAKS = f"""
WITH {POINT_TABLES},
splits AS (
    SELECT s.series_id, s.q, s.year, s.period,
        count(*) FILTER (p.q < s.q) AS n_before, count(*) FILTER (p.q >= s.q) AS n_after,
        (sum(p.figure) FILTER (p.q < s.q))::DOUBLE / n_before AS mean_before,
        (sum(p.figure) FILTER (p.q >= s.q))::DOUBLE / n_after AS mean_after,
        n_before * var_pop(p.value) FILTER (p.q < s.q)
            + n_after * var_pop(p.value) FILTER (p.q >= s.q) AS cost
    FROM points AS s JOIN points AS p USING (series_id) WHERE s.unit = 'yoy'
    GROUP BY s.series_id, s.q, s.year, s.period
    HAVING n_before >= 8 AND n_after >= 8 AND min(p.value) < max(p.value)
)
SELECT series_id, year AS break_year, period AS break_period, mean_before, mean_after
FROM (FROM splits QUALIFY cost <= 1.000000001 * min(cost) OVER (PARTITION BY series_id))
QUALIFY q = min(q) OVER (PARTITION BY series_id)
"""

HEADLINE_LEAD_LAG = f"""
WITH {POINT_TABLES}
SELECT p.series_id, (h.q - p.q)::INT AS lead_quarters, count(*) AS pairs,
    nullif(corr(p.value, h.value), 'NaN') AS correlation
FROM points AS p JOIN points AS h ON h.q BETWEEN p.q - 4 AND p.q + 4
WHERE h.series_id = 'PRS30006032' AND p.series_id <> h.series_id AND p.unit = 'qoq'
GROUP BY ALL HAVING count(*) >= 12
"""
