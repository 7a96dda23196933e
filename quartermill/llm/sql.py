"""DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

_WORDS = r"""
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"""

SUBSTRING_DEDUP = f"""
    WITH split AS ({_WORDS}),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM places
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER ahead = 13),
    repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    cut AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remaining
        FROM places ANTI JOIN cut USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(remaining, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""

WARC_ROUND_TRIP = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM firsts"""
