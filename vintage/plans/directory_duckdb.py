"""DuckDB statements of what the directory-listing and manifest jobs return, over the input
tables registered as views under their names; used to test the jobs."""

#: Listing entries of every index page: text without markup, entities decoded, white
#: space collapsed, then every ``date time AM|PM size name`` match.
EXTRACT_LISTING = r"""
WITH t AS (
  SELECT page_id, crawled_at, base_url,
         regexp_replace(
           replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(regexp_replace(html, '(?i)<br\s*/?>', chr(10), 'g'), '<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'),
           '[\s\x{00A0}]+', ' ', 'g') AS txt
  FROM index_pages
),
m AS (
  SELECT page_id, crawled_at, base_url,
         unnest(regexp_extract_all(txt, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) ([0-9]{1,2}:[0-9]{2}) (AM|PM) ([0-9]+) (\S+)', 0)) AS e
  FROM t
),
p AS (
  SELECT page_id, crawled_at, base_url,
         regexp_extract(e, '^(\S+) (\S+) (\S+) (\S+) (\S+)$', ['d', 'tm', 'ap', 'sz', 'name']) AS g
  FROM m
)
SELECT page_id, crawled_at, g.name AS source_object, base_url || g.name AS source_url,
       CAST(try_strptime(g.d || ' ' || g.tm || ' ' || g.ap, '%m/%d/%Y %I:%M %p') AS TIMESTAMP) AT TIME ZONE 'UTC'
         AS source_modified_dt,
       TRY_CAST(g.sz AS BIGINT) AS source_size
FROM p
WHERE try_strptime(g.d || ' ' || g.tm || ' ' || g.ap, '%m/%d/%Y %I:%M %p') IS NOT NULL
  AND TRY_CAST(g.sz AS BIGINT) IS NOT NULL
"""

LISTING_DUPLICATE_KEYS = f"""
SELECT crawled_at, source_object, count(*) AS copies FROM ({EXTRACT_LISTING})
GROUP BY crawled_at, source_object HAVING count(*) > 1
"""

_LATEST_LISTING = f"""
SELECT * FROM ({EXTRACT_LISTING}) WHERE crawled_at = (SELECT max(crawled_at) FROM index_pages)
"""

_CHANGES = f"""
SELECT coalesce(l.source_object, m.source_object) AS source_object,
       CASE WHEN m.source_object IS NULL THEN 'new'
            WHEN l.source_object IS NULL AND m.status = 'active' THEN 'removed'
            WHEN l.source_object IS NULL THEN 'already_removed'
            WHEN m.status = 'removed' THEN 'reactivated'
            WHEN l.source_modified_dt IS DISTINCT FROM m.source_modified_dt
              OR l.source_size IS DISTINCT FROM m.source_size THEN 'changed_candidate'
            ELSE 'unchanged' END AS change_type,
       l.source_url AS l_url, l.source_modified_dt AS l_modified, l.source_size AS l_size
FROM ({_LATEST_LISTING}) l
FULL OUTER JOIN (SELECT * FROM ingest_manifest WHERE source_name = 'px_files') m ON m.source_object = l.source_object
"""

CLASSIFY_CHANGES = f"SELECT source_object, change_type FROM ({_CHANGES})"

CHANGE_SUMMARY = f"SELECT change_type, count(*) AS objects FROM ({_CHANGES}) GROUP BY change_type"

STATUS_SUMMARY = "SELECT status, count(*) AS objects FROM ingest_manifest WHERE source_name = 'px_files' GROUP BY status"

MANIFEST_AFTER_LISTING = f"""
WITH c AS ({_CHANGES}), run AS (SELECT max(crawled_at) AS ts FROM index_pages)
SELECT m.source_name, m.source_object,
       CASE WHEN c.change_type = 'unchanged' THEN c.l_url ELSE m.source_url END AS source_url,
       CASE WHEN c.change_type = 'unchanged' THEN c.l_modified ELSE m.source_modified_dt END AS source_modified_dt,
       CASE WHEN c.change_type = 'unchanged' THEN c.l_size ELSE m.source_size END AS source_size,
       m.content_hash, m.volume_path,
       CASE WHEN c.change_type = 'unchanged' THEN 'active' WHEN c.change_type = 'removed' THEN 'removed'
            ELSE m.status END AS status,
       m.first_seen_dt,
       CASE WHEN c.change_type = 'unchanged' THEN (SELECT ts FROM run) ELSE m.last_seen_dt END AS last_seen_dt,
       m.ingested_dt, m.landing_dir
FROM ingest_manifest m
LEFT JOIN c ON m.source_name = 'px_files' AND c.source_object = m.source_object
"""

VERSIONED_PATHS = f"""
WITH run AS (SELECT strftime(max(crawled_at) AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S%f') AS stamp FROM index_pages)
SELECT source_object, 'raw/px' AS landing_dir,
       'raw/px/' || source_object || '/v=' || (SELECT stamp FROM run) AS version_dir,
       'raw/px/' || source_object || '/v=' || (SELECT stamp FROM run) || '/' || source_object AS file_path
FROM ({_CHANGES}) WHERE change_type IN ('new', 'reactivated', 'changed_candidate')
"""

ACTIVE_SOURCES = """
SELECT source_object, volume_path FROM ingest_manifest
WHERE source_name = 'px_files' AND status = 'active' AND source_object NOT IN ('pr.contacts', 'pr.txt')
"""

BRONZE_TABLE_NAMES = f"""
SELECT source_object, volume_path,
       'px_' || regexp_replace(regexp_replace(lower(source_object), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')
         || '_raw' AS table_name
FROM ({ACTIVE_SOURCES})
"""

LAND_DOWNLOADS = """
SELECT download_id, source_object, requested_at, actual_size, content_hash, outcome,
       CASE WHEN outcome = 'landed' THEN 'raw/px/' || source_object || '/v=' || strftime(requested_at, '%Y%m%dT%H%M%S%f') || '/' || source_object END AS volume_path
FROM (
  SELECT *, CASE WHEN NOT complete THEN 'rejected'
                 WHEN content_hash = lag(content_hash) OVER (PARTITION BY source_object, complete ORDER BY requested_at) THEN 'unchanged'
                 ELSE 'landed' END AS outcome
  FROM (SELECT *, strlen(content) AS actual_size, sha256(content) AS content_hash, listed_size IS NULL OR listed_size = strlen(content) AS complete
        FROM object_downloads)
)
"""
