"""DuckDB SQL reference implementations of the mirror queries, used to verify results in tests."""

SOURCE_MS = r"""
CASE WHEN regexp_full_match(
    last_modified, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d GMT'
) THEN epoch_ms(try_strptime(last_modified[6:25], '%d %b %Y %H:%M:%S')) END"""

LISTING_TABLES = rf"""
links AS (
    SELECT folder, url, crawled_at,
        unnest(regexp_extract_all(html, '(?i)<a[^>]*href="[^"]*">(pr[^<]+)</a>', 1)) AS name
    FROM listing_pages
),
file_links AS (SELECT * FROM links WHERE NOT regexp_matches(name, '[/\\]')),
listed AS (
    SELECT DISTINCT folder, name, url || name AS url FROM file_links
    WHERE (folder, crawled_at) IN (SELECT folder, max(crawled_at) FROM listing_pages GROUP BY 1)
),
remote AS (SELECT *, {SOURCE_MS} AS source_ms FROM remote_files)"""

SYNC_TABLES = f"""{LISTING_TABLES},
planned AS (
    SELECT folder, name, remote.content,
        CASE WHEN listed.name IS NULL THEN 'delete'
            WHEN stored.name IS NULL THEN 'add'
            WHEN source_ms <= modified_ms THEN 'keep'
            ELSE 'update' END AS action,
        action IN ('add', 'update') AS copied,
        copied AND (error IS NOT NULL OR remote.content IS NULL) AS failed
    FROM listed
    FULL JOIN stored_files AS stored USING (folder, name)
    LEFT JOIN remote USING (folder, name)
    WHERE folder IN (SELECT folder FROM listed) AND name <> 'index.html'
),
outcomes AS (
    SELECT *,
        CASE WHEN failed THEN 'failed'
            WHEN action = 'delete' AND bool_or(failed) OVER (PARTITION BY folder) THEN 'skipped'
            ELSE 'done' END AS status
    FROM planned
),
synced_files AS (
    SELECT folder, name, content FROM outcomes WHERE copied AND status = 'done'
    UNION ALL
    SELECT folder, name, content FROM stored_files
    ANTI JOIN (FROM outcomes WHERE action <> 'keep' AND status = 'done') USING (folder, name)
)"""

SYNC_MIRROR = f"WITH {SYNC_TABLES} SELECT folder, name, action, status FROM outcomes"

PLAN_MIRROR_SYNC = f"""
WITH {SYNC_TABLES}
SELECT folder, count(action) = 0 AS refused,
    count(*) FILTER (action = 'add') AS adds,
    count(*) FILTER (action = 'update') AS updates,
    count(*) FILTER (action = 'keep') AS keeps,
    count(*) FILTER (action = 'delete') AS deletes,
    coalesce(sum(octet_length(content)) FILTER (copied), 0)::BIGINT AS bytes_to_fetch
FROM (SELECT DISTINCT folder FROM listing_pages) LEFT JOIN planned USING (folder)
GROUP BY folder
"""

SCAN_MIRROR_MANIFEST = """
SELECT folder, name, octet_length(content) AS size_bytes, modified_ms
FROM stored_files WHERE folder IN (SELECT folder FROM listing_pages)
"""

FETCH_LISTED_FILES = f"""
WITH {LISTING_TABLES},
answers AS (
    SELECT listed.*, content, source_ms,
        CASE WHEN remote.url IS NULL THEN 'not found'
            WHEN error IS NOT NULL THEN error
            WHEN content IS NULL THEN 'no content' END AS failure
    FROM listed LEFT JOIN remote ON listed.url = remote.url
)
SELECT folder, name, url,
    if(failure IS NULL, octet_length(content), NULL) AS size_bytes,
    if(failure IS NULL, md5(content), NULL) AS md5,
    if(failure IS NULL, source_ms, NULL) AS modified_ms,
    failure AS error
FROM answers
"""

INDEX_PAGES = """
WITH escaped AS (
    SELECT folder, name,
        if(name = 'index.html', NULL, name).replace('&', '&amp;').replace('<', '&lt;')
            .replace('>', '&gt;').replace('"', '&quot;').replace('''', '&#x27;') AS link
    FROM stored_files
)
SELECT folder, count(link) AS files,
    concat(
        '<html><body><ul>',
        string_agg('<li><a href=''' || link || '''>' || link || '</a></li>', '' ORDER BY name),
        '</ul></body></html>'
    ) AS html
FROM escaped GROUP BY folder
"""

LISTING_LINKS = rf"""
WITH {LISTING_TABLES}
SELECT folder, crawled_at, name, count(*) AS links,
    CASE WHEN contains(name, '://') THEN 'url'
        WHEN ends_with(name, '/') THEN 'directory'
        WHEN regexp_matches(name, '[/\\]') THEN 'unsafe'
        ELSE 'file' END AS verdict,
    if(verdict = 'file', url || name, NULL) AS file_url
FROM links GROUP BY folder, crawled_at, name, url
"""

LISTING_CHANGES = f"""
WITH {LISTING_TABLES},
presence AS (
    SELECT folder, crawled_at, name, seen.name IS NOT NULL AS present
    FROM (SELECT DISTINCT folder, crawled_at FROM file_links)
    JOIN (SELECT DISTINCT folder, name FROM file_links) USING (folder)
    LEFT JOIN (SELECT DISTINCT * FROM file_links) AS seen USING (folder, crawled_at, name)
)
SELECT folder, crawled_at, name,
    CASE WHEN NOT present THEN 'removed'
        WHEN sum(present::INT) OVER crawls > 1 THEN 'returned'
        ELSE 'added' END AS change_type
FROM presence
WINDOW crawls AS (PARTITION BY folder, name ORDER BY crawled_at)
QUALIFY present <> lag(present) OVER crawls
"""

MIRROR_CONTENT_AUDIT = f"""
SELECT folder, name,
    CASE WHEN remote.name IS NULL THEN 'only_stored'
        WHEN error IS NOT NULL OR remote.content IS NULL THEN 'unreachable'
        WHEN stored.name IS NULL THEN 'only_remote'
        WHEN stored.content = remote.content THEN 'identical'
        WHEN {SOURCE_MS} <= modified_ms THEN 'silent_change'
        ELSE 'stale' END AS state,
    CASE WHEN state IN ('identical', 'silent_change', 'stale')
        THEN octet_length(remote.content) - octet_length(stored.content) END AS size_change
FROM stored_files AS stored FULL JOIN remote_files AS remote USING (folder, name)
WHERE name <> 'index.html'
"""

DUPLICATE_PAYLOADS = """
SELECT sha256(content) AS sha256, octet_length(content) AS size_bytes, count(*) AS copies,
    count(DISTINCT folder) AS folders, size_bytes * (copies - 1) AS wasted_bytes,
    first(folder || name ORDER BY modified_ms, folder || name) AS first_path
FROM stored_files WHERE octet_length(content) > 0
GROUP BY content HAVING count(*) > 1
"""

MIRROR_LAG = f"""
SELECT folder, count(*) AS files, count(*) - count(modified_ms) AS missing,
    count(*) FILTER (source_ms > modified_ms) AS behind, count(*) - count(source_ms) AS undated,
    max(if(source_ms > modified_ms, source_ms - modified_ms, 0)) AS max_lag_ms
FROM (SELECT folder, name, {SOURCE_MS} AS source_ms FROM remote_files)
LEFT JOIN stored_files USING (folder, name)
GROUP BY folder
"""

RECLAIMABLE_SPACE = f"""
WITH {SYNC_TABLES}
SELECT folder, count(*) AS files, sum(octet_length(content))::BIGINT AS size_bytes
FROM stored_files ANTI JOIN synced_files USING (folder, name) GROUP BY folder
"""
