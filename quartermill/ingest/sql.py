"""DuckDB SQL equivalents of the ingestion queries, used as reference implementations in tests."""

# DuckDB has no Latin-1 decoder, but it renders bytes with escapes that map onto JSON escapes.
TEXT = r"""('"' || replace(content::VARCHAR, '\x', '\u00') || '"').json_extract_string('$')"""
LINES = rf"regexp_split_to_array({TEXT}, '\r?\n')"
NON_BLANK_LINES = rf"[line FOR line IN {LINES} IF regexp_matches(line, '[^ \t]')]"
HEADER = "[translate(trim(field, ' '), ' -', '__') FOR field IN string_split(lines[1], chr(9))]"

# CTEs that parse a `data_files` table into `data_lines`.
DATA_LINES = rf"""
numbered AS (
    SELECT * EXCLUDE (content, lines), unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, {LINES} AS lines FROM data_files)
),
split AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line, chr(9))] AS f
    FROM numbered WHERE line_no > 1 AND regexp_matches(line, '[^ \t]')
),
data_lines AS (
    SELECT *, f[1] AS series_id,
        CASE WHEN regexp_full_match(f[2], '\d{{4}}') THEN f[2]::INT END AS year,
        f[3] AS period,
        CASE WHEN regexp_full_match(f[4], '-?\d{{1,12}}(\.\d{{1,6}})?')
            THEN f[4]::DECIMAL(18, 6) END AS value,
        f[5] AS footnote_codes
    FROM split
)"""

LOAD_RAW_TABLES = f"""
WITH files AS (
    SELECT folder, name, replace(name, '.', '_') AS table_name, {NON_BLANK_LINES} AS lines
    FROM stored_files
),
judged AS (
    SELECT *,
        CASE WHEN name = 'pr.txt' OR name NOT ILIKE 'pr%' THEN 'skipped'
            WHEN NOT regexp_full_match(table_name, '[A-Za-z0-9_]+')
                OR count(*) OVER (PARTITION BY folder, lower(table_name)) > 1
                OR len(lines) = 0
                OR list_contains(header, '')
                OR list_unique([lower(field) FOR field IN header]) < len(header) THEN 'rejected'
            ELSE 'loaded' END AS status
    FROM (SELECT *, {HEADER} AS header FROM files)
)
SELECT folder, name, table_name, status,
    if(status = 'loaded', array_to_string(header, ','), NULL) AS column_names,
    if(status = 'loaded', len(lines) - 1, NULL) AS row_count
FROM judged
"""

PARSE_OBSERVATION_FILES = f"""
WITH data_files AS (FROM stored_files WHERE starts_with(name, 'pr.data.')), {DATA_LINES}
SELECT folder, name, line_no, series_id, year, period, value::DOUBLE AS value, footnote_codes,
    CASE WHEN len(f) < 4 THEN 'short_line'
        WHEN series_id IS NULL THEN 'no_series'
        WHEN year IS NULL THEN 'bad_year'
        WHEN period IS NULL THEN 'no_period'
        WHEN value IS NULL AND f[4] IS NOT NULL THEN 'bad_value' END AS problem
FROM data_lines
"""

INFER_RAW_SCHEMAS = rf"""
WITH files AS (
    SELECT folder, name, lines, {HEADER} AS header
    FROM (SELECT *, {NON_BLANK_LINES} AS lines FROM stored_files)
    WHERE name ILIKE 'pr%' AND name <> 'pr.txt'
),
headers AS (
    SELECT folder, name, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM files
),
cells AS (
    SELECT *, nullif(trim(string_split(line, chr(9))[place], ' '), '') AS cell
    FROM headers
    LEFT JOIN (SELECT folder, name, unnest(lines[2:]) AS line FROM files) USING (folder, name)
)
SELECT name, column_name, count(DISTINCT folder) AS files, count(cell) AS filled_cells,
    count(line) - count(cell) AS empty_cells,
    CASE WHEN bool_and(regexp_full_match(cell, '-?\d{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells GROUP BY name, column_name
"""

CLASSIFY_STORED_FILES = rf"""
WITH files AS (
    SELECT *, {TEXT} AS latin, try(decode(content)) AS utf8, {NON_BLANK_LINES} AS lines
    FROM stored_files
)
SELECT folder, name,
    CASE WHEN NOT regexp_matches(latin, '[^\x00-\x7f]') THEN 'ascii'
        WHEN utf8 IS NOT NULL THEN 'utf8' ELSE 'latin1' END AS encoding,
    length(coalesce(utf8, latin)) AS char_count, len(lines) AS line_count,
    CASE WHEN len(lines) = 0 THEN 'empty'
        WHEN contains(lines[1], chr(9))
            AND 2 * len([line FOR line IN lines IF contains(line, chr(9))]) > len(lines)
        THEN 'table' ELSE 'text' END AS kind
FROM files
"""

SCHEMA_DRIFT = f"""
WITH files AS (
    SELECT 'old' AS side, folder, name, content FROM stored_files
    UNION ALL SELECT 'new', folder, name, content FROM remote_files WHERE error IS NULL
),
headers AS (
    SELECT side, folder, name, {HEADER} AS header FROM (SELECT *, {LINES} AS lines FROM files)
    WHERE octet_length(content) > 0 AND name <> 'pr.txt'
),
pairs AS (
    SELECT folder, name, a.header AS was, b.header AS now
    FROM headers AS a JOIN headers AS b USING (folder, name)
    WHERE a.side = 'old' AND b.side = 'new' AND a.header <> b.header
)
SELECT folder, name,
    array_to_string(list_sort(list_distinct([c FOR c IN now IF c NOT IN was])), ',') AS added,
    array_to_string(list_sort(list_distinct([c FOR c IN was IF c NOT IN now])), ',') AS removed,
    len([c FOR c IN was IF list_position(was, c) <> list_position(now, c)]) > 0 AS moved
FROM pairs
"""

RELEASE_DIFF = f"""
WITH versions AS (
    SELECT 'old' AS side, folder, name, content FROM stored_files
    UNION ALL SELECT 'new', folder, name, content FROM remote_files WHERE error IS NULL
),
data_files AS (
    FROM versions WHERE name = 'pr.data.0.Current' AND content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY folder) = 2
),
{DATA_LINES},
cells AS (
    SELECT side, folder, series_id, year, coalesce(period, '') AS period, max(value) AS value
    FROM data_lines WHERE series_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT folder, series_id, year, period,
    CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'removed'
        ELSE 'revised' END AS change_type,
    a.value::DOUBLE AS old_value, b.value::DOUBLE AS new_value
FROM (FROM cells WHERE side = 'old') AS a
FULL JOIN (FROM cells WHERE side = 'new') AS b USING (folder, series_id, year, period)
WHERE a.side IS NULL OR b.side IS NULL OR a.value IS DISTINCT FROM b.value
"""

PUBLISH_SERIES_DIRECTORY = rf"""
WITH files AS (
    SELECT folder, name, lines, {HEADER} AS header
    FROM (SELECT *, {LINES} AS lines FROM stored_files)
    WHERE name IN ('pr.series', 'pr.sector', 'pr.measure')
),
numbered AS (
    SELECT * EXCLUDE lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM files
),
split AS (
    SELECT folder, name, n, [
        nullif(trim(string_split(line, chr(9))[list_position(header, c)], ' '), '') FOR c
        IN ['series_id', 'title', 'sector_code', 'sector_text', 'measure_code', 'measure_text']
    ] AS f
    FROM numbered WHERE n > 1
),
keyed AS (SELECT *, [regexp_replace(x, '^0*(\d+)$', '\1') FOR x IN f] AS k FROM split),
texts AS (
    SELECT folder, name, if(name = 'pr.sector', k[3], k[5]) AS code, arg_max(f, n) AS f
    FROM keyed GROUP BY ALL
)
SELECT s.folder, s.f[1] AS series_id, s.f[2] AS title, s.f[3] AS sector_code,
    a.f[4] AS sector_text, s.f[5] AS measure_code, b.f[6] AS measure_text
FROM keyed AS s
LEFT JOIN texts AS a ON a.folder = s.folder AND a.name = 'pr.sector' AND a.code = s.k[3]
LEFT JOIN texts AS b ON b.folder = s.folder AND b.name = 'pr.measure' AND b.code = s.k[5]
WHERE s.name = 'pr.series' AND s.f[1] IS NOT NULL
QUALIFY s.n = max(s.n) OVER (PARTITION BY s.folder, s.f[1])
"""
