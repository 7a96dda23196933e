"""DuckDB SQL equivalents of the reports, used as reference queries in tests."""

from quartermill.ingest.sql import DATA_LINES
from quartermill.population.sql import DOCUMENT_TABLES, REPLY_TABLES
from quartermill.series.sql import POINT_TABLES

CURRENT_FILES = "data_files AS (FROM stored_files WHERE name = 'pr.data.0.Current')"

BEST_YEAR_OF_LINES = """
SELECT series_id, year, sum(value)::DOUBLE AS yearly_sum FROM data_lines
WHERE series_id IS NOT NULL AND year IS NOT NULL GROUP BY series_id, year
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY sum(value) DESC NULLS LAST, year) = 1
"""

SNAPSHOT_RECORDS = """
SELECT year, population FROM reply_records SEMI JOIN snapshots USING (reply_id)
WHERE area = 'nation' AND year BETWEEN 2013 AND 2018
"""

NATION_RECORDS = f"""
WITH {DOCUMENT_TABLES} FROM saved_records WHERE area = 'nation' AND year BETWEEN 2013 AND 2018
"""

RANK_SERIES_YEARS = f"""
WITH {POINT_TABLES}
SELECT series_id, year, sum(figure)::DOUBLE AS yearly_sum,
    row_number() OVER (PARTITION BY series_id ORDER BY sum(figure) DESC NULLS LAST, year)::INT
        AS year_rank
FROM dated GROUP BY series_id, year
"""

BEST_YEAR = (
    f"SELECT series_id, year, yearly_sum FROM ({RANK_SERIES_YEARS}) WHERE year_rank = 1"
)

POPULATION_STATS = f"""
SELECT avg(population) AS mean_population, stddev_samp(population) AS std_population
FROM ({NATION_RECORDS})
"""

SERIES_WITH_POPULATION = f"""
WITH {POINT_TABLES}
SELECT series_id, dated.year, period, value, footnote_codes, population
FROM dated LEFT JOIN ({NATION_RECORDS}) USING (year)
WHERE series_id = 'PRS30006032' AND period = 'Q01'
"""

BEST_YEAR_REPORT = f"WITH {CURRENT_FILES}, {DATA_LINES} {BEST_YEAR_OF_LINES}"

POPULATION_STATS_REPORT = f"""
WITH {REPLY_TABLES}
SELECT avg(population) AS mean_population, stddev_samp(population) AS std_population
FROM ({SNAPSHOT_RECORDS})
"""

SERIES_POPULATION_REPORT = f"""
WITH {CURRENT_FILES}, {DATA_LINES}, {REPLY_TABLES}
SELECT series_id, data_lines.year, period, value::DOUBLE AS value, footnote_codes, population
FROM data_lines LEFT JOIN ({SNAPSHOT_RECORDS}) USING (year)
WHERE series_id = 'PRS30006032' AND period = 'Q01' AND data_lines.year IS NOT NULL
"""

EXPORT_CSV_REPORTS = f"""
SELECT 'series_with_population' AS report, * FROM ({SERIES_WITH_POPULATION})
UNION ALL BY NAME
SELECT 'best_year' AS report, series_id, year, yearly_sum AS value FROM ({BEST_YEAR})
UNION ALL BY NAME
SELECT 'population_stats' AS report, mean_population AS population, std_population
FROM ({POPULATION_STATS})
"""

BEST_YEAR_OF_QUARTERS = f"""
WITH {POINT_TABLES}
SELECT series_id, year, sum(figure)::DOUBLE AS yearly_sum, count(*)::INT AS quarters,
    (sum(figure) - lead(sum(figure)) OVER ranking)::DOUBLE AS margin
FROM points GROUP BY series_id, year
WINDOW ranking AS (PARTITION BY series_id ORDER BY sum(figure) DESC, year)
QUALIFY row_number() OVER ranking = 1
"""

BEST_YEAR_DISTRIBUTION = f"""
SELECT sector_id, year, count(*) AS series_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sector_id) AS share
FROM ({BEST_YEAR}) LEFT JOIN series_catalog USING (series_id)
WHERE yearly_sum IS NOT NULL GROUP BY sector_id, year
"""

TOP_SERIES_PER_SECTOR = f"""
WITH {POINT_TABLES}
SELECT sector_id, year,
    row_number() OVER (PARTITION BY sector_id, year ORDER BY sum(figure) DESC, series_id)::INT
        AS place,
    series_id, sum(figure)::DOUBLE AS yearly_sum
FROM points WHERE unit = 'yoy' AND sector_id IS NOT NULL
GROUP BY sector_id, year, series_id QUALIFY place <= 3
"""

OBSERVATIONS_WITH_POPULATION = f"""
WITH {DOCUMENT_TABLES}
SELECT trim(o.series_id, ' ') AS series_id, o.year, trim(period, ' ') AS period, value,
    trim(footnote_codes, ' ') AS footnote_codes, c.area, population
FROM observations AS o
LEFT JOIN series_catalog AS c ON c.series_id = trim(o.series_id, ' ')
LEFT JOIN saved_records AS r ON r.area = c.area AND r.year = o.year
"""

LABELLED_OBSERVATIONS = """
SELECT trim(o.series_id, ' ') AS series_id, year, trim(o.period, ' ') AS period, value, title,
    unit, sector_name, m.label AS measure_label, p.label AS period_label
FROM observations AS o
LEFT JOIN series_catalog AS c ON c.series_id = trim(o.series_id, ' ')
LEFT JOIN sectors USING (sector_id)
LEFT JOIN code_labels AS m ON m.kind = 'measure' AND m.code = measure_code
LEFT JOIN code_labels AS p ON p.kind = 'period' AND p.code = trim(o.period, ' ')
"""

QUARTER_PIVOT = f"""
WITH {POINT_TABLES}
SELECT series_id, year, max(value) FILTER (period = 'Q01') AS q01,
    max(value) FILTER (period = 'Q02') AS q02, max(value) FILTER (period = 'Q03') AS q03,
    max(value) FILTER (period = 'Q04') AS q04, max(value) FILTER (period = 'Q05') AS q05
FROM latest_values WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') GROUP BY series_id, year
"""

SECTOR_MEASURE_CUBE = f"""
WITH {POINT_TABLES}
SELECT grouping(sector_id, measure_code, year)::INT AS rolled_up, sector_id, measure_code, year,
    count(*) AS points, count(DISTINCT series_id) AS series_count,
    sum(figure)::DOUBLE / count(*) AS mean_value
FROM points WHERE unit = 'yoy' GROUP BY CUBE (sector_id, measure_code, year) HAVING count(*) > 0
"""
