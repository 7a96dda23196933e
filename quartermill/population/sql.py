"""DuckDB reference queries used in tests to verify the population jobs."""

from quartermill.series.sql import POINT_TABLES

REPLY_TABLES = """
replies AS (SELECT DISTINCT *, coalesce(json_valid(body), false) AS valid FROM population_replies),
snapshots AS (
    FROM replies WHERE valid
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY fetched_at DESC, reply_id DESC) = 1
),
elements AS (
    SELECT *, unnest(data) AS element, generate_subscripts(data, 1)::INT AS record_no
    FROM (SELECT *, json_extract(if(valid, body, NULL), '$.data[*]') AS data FROM replies)
),
reply_records AS (
    SELECT reply_id, fetched_at, record_no, area, element ->> 'Nation' AS area_name,
        CASE WHEN json_type(element, 'Year') IN ('BIGINT', 'UBIGINT')
            THEN (element ->> 'Year')::BIGINT END AS year,
        CASE WHEN json_type(element, 'Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (element ->> 'Population')::DOUBLE END AS population
    FROM elements
)"""

DOCUMENT_TABLES = """
saved_records AS (SELECT area, saved_at, unnest(data, recursive := true) FROM population_docs),
populations AS (
    SELECT area, year, max(population) AS population FROM saved_records
    WHERE population > 0 AND year IS NOT NULL GROUP BY ALL
)"""

SNAPSHOT_POPULATION = f"""
WITH {REPLY_TABLES}
SELECT area, area || '_data.json' AS file_name, reply_id, strlen(body) AS size_bytes,
    md5(body) AS md5, rejected
FROM (SELECT area, count(*) FILTER (NOT valid) AS rejected FROM replies GROUP BY area)
LEFT JOIN snapshots USING (area)
"""

FLATTEN_POPULATION_REPLIES = (
    f"WITH {REPLY_TABLES} SELECT * EXCLUDE fetched_at FROM reply_records"
)

POPULATION_RESTATEMENTS = f"""
WITH {REPLY_TABLES}
SELECT area, year, fetched_at, reply_id, max(r.population) AS population,
    lag(max(r.population)) OVER (PARTITION BY area, year ORDER BY fetched_at, reply_id)
        AS earlier_population
FROM reply_records AS r WHERE year IS NOT NULL AND r.population IS NOT NULL
GROUP BY area, year, fetched_at, reply_id QUALIFY max(r.population) <> earlier_population
"""

UPSERT_POPULATION = f"""
WITH {REPLY_TABLES}, {DOCUMENT_TABLES},
base AS (
    SELECT area, year, saved_at, max(population) AS saved FROM saved_records
    WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL
),
offers AS (
    SELECT area, year, fetched_at, population AS offered FROM reply_records
    WHERE year IS NOT NULL AND population IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area, year ORDER BY fetched_at DESC, reply_id DESC, population DESC
    ) = 1
)
SELECT area, year, if(saved IS NULL OR fetched_at > saved_at, offered, saved) AS population,
    CASE WHEN saved IS NULL THEN 'inserted' WHEN population <> saved THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM base FULL JOIN offers USING (area, year)
"""

POPULATION_STATS_BY_AREA = f"""
WITH {DOCUMENT_TABLES}
SELECT area, count(population) AS records, avg(population) AS mean_population,
    stddev_samp(population) AS std_population
FROM population_docs LEFT JOIN (FROM saved_records WHERE year BETWEEN 2013 AND 2018) USING (area)
GROUP BY area
"""

POPULATION_GROWTH = f"""
WITH {DOCUMENT_TABLES},
known AS (FROM populations WHERE year BETWEEN 1900 AND 2100),
calendar AS (
    SELECT area, unnest(generate_series(min(year), max(year))) AS year FROM known GROUP BY area
),
filled AS (
    SELECT c.area, c.year, a.year <> b.year AS interpolated,
        a.population + (b.population - a.population) * (c.year - a.year)
            / greatest(b.year - a.year, 1) AS population
    FROM calendar AS c
    ASOF JOIN known AS a ON a.area = c.area AND a.year <= c.year
    ASOF JOIN known AS b ON b.area = c.area AND b.year >= c.year
)
SELECT area, year, population, interpolated,
    100 * (population / lag(population) OVER (PARTITION BY area ORDER BY year) - 1) AS growth_pct
FROM filled
"""

PER_CAPITA_LEVELS = f"""
WITH {POINT_TABLES}, {DOCUMENT_TABLES}
SELECT series_id, p.year, period, value, max(known.year) AS population_year,
    1000 * value / arg_max(population, known.year) AS per_thousand
FROM points AS p LEFT JOIN populations AS known ON known.area = p.area AND known.year <= p.year
WHERE unit = 'level' GROUP BY series_id, p.year, period, value
"""

POPULATION_WEIGHTED_GROWTH = f"""
WITH {POINT_TABLES}, {DOCUMENT_TABLES},
rates AS (
    SELECT measure_code, area, year, period, sum(figure)::DOUBLE / count(*) AS rate
    FROM points WHERE unit = 'yoy' AND area <> 'nation' GROUP BY ALL
)
SELECT measure_code, rates.year, period, count(*) AS areas, sum(p.population) AS population,
    sum(rate * p.population) / sum(p.population) AS weighted_growth
FROM rates JOIN populations AS p USING (area, year) GROUP BY measure_code, rates.year, period
"""

SERIES_POPULATION_CORRELATION = f"""
WITH {POINT_TABLES}, {DOCUMENT_TABLES},
means AS (
    SELECT series_id, area, year, sum(figure)::DOUBLE / 4 AS mean
    FROM points WHERE unit = 'level' GROUP BY ALL HAVING count(*) = 4
)
SELECT series_id, area, count(*) AS pairs, nullif(corr(mean, population), 'NaN') AS correlation
FROM means JOIN populations USING (area, year) GROUP BY ALL HAVING count(*) >= 5
"""
