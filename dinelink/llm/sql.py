"""What some of the queries return, stated a second time as plain DuckDB SQL. The tests compare the two."""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ),
    referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referring
"""

COMMON_LINE_REMOVAL = r"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
        FROM numbered
    ),
    verdicts AS (SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY 1)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM keyed JOIN verdicts USING (line_key)
    GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                        FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM split
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b ON a.shingle IS NOT DISTINCT FROM b.shingle
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, other FROM links
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, class_id, n_links
    FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY 1)
    JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY 1) USING (doc_id)
"""
