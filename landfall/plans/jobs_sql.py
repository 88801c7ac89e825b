"""DuckDB SQL stating what some jobs of :mod:`landfall.plans.jobs` return.

Each constant is a query over the workload's tables, registered as views
under their own names, and the tests compare the Spark job with it.  Jobs
that read ZIP archives have no SQL statement: SQL cannot open an archive.
White space in a url means the characters space, tab, newline, vertical
tab, form feed and carriage return, as in the jobs.
"""

# One row per request with the url check: 'missing_url', 'blank_url' or none.
VALIDATE_REQUESTS_SQL = r"""
SELECT request_id, url, requested_at, reason IS NULL AS valid, reason
FROM (
  SELECT DISTINCT ON (request_id) request_id, url, requested_at,
         CASE WHEN url IS NULL THEN 'missing_url'
              WHEN regexp_matches(url, '^[ \t\n\v\f\r]*$') THEN 'blank_url' END AS reason
  FROM fetch_requests)
"""

_FETCHED = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, url FROM fetch_requests),
w AS (SELECT url, status_code, body FROM remote_files WHERE status_code IS NOT NULL),
f AS (
  SELECT r.request_id, r.url, w.status_code,
         CAST(octet_length(coalesce(w.body, ''::BLOB)) AS BIGINT) AS body_bytes,
         sha256(coalesce(w.body, ''::BLOB)) AS body_sha256
  FROM r LEFT JOIN w
    ON r.url = w.url AND NOT regexp_matches(r.url, '^[ \t\n\v\f\r]*$'))
"""

# Each request's status and body digest; transport failures have null status.
FETCH_URLS_SQL = _FETCHED + """
SELECT request_id, url, status_code,
       CASE WHEN status_code IS NOT NULL THEN body_bytes END AS body_bytes,
       CASE WHEN status_code IS NOT NULL THEN body_sha256 END AS body_sha256,
       status_code IS NULL AS transport_error
FROM f
"""

# Every request tagged accepted exactly when its status is 200.
SPLIT_BY_STATUS_SQL = _FETCHED + """
SELECT request_id, status_code, coalesce(status_code = 200, false) AS accepted FROM f
"""

# Requests per status received, null for no response.
FETCH_STATUS_COUNTS_SQL = _FETCHED + """
SELECT status_code, count(*) AS request_count, coalesce(status_code = 200, false) AS accepted
FROM f GROUP BY status_code
"""

_OBJECTS = """
WITH o AS (SELECT container, blob_name, max(size_bytes) AS size_bytes
           FROM blob_listing GROUP BY container, blob_name)
"""

# Objects and bytes of the whole listing, repeated pages counted once.
INVENTORY_TOTALS_SQL = _OBJECTS + """
SELECT count(*) AS file_count,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       round_even(CAST(coalesce(sum(size_bytes), 0) AS DOUBLE) / 1048576, 1) AS total_mib
FROM o
"""

# Objects and bytes per known container, zeros for containers without rows.
CONTAINER_TOTALS_SQL = _OBJECTS + """,
t AS (SELECT container, count(*) AS n, sum(size_bytes) AS b FROM o GROUP BY container)
SELECT c.container,
       CAST(coalesce(t.n, 0) AS BIGINT) AS file_count,
       CAST(coalesce(t.b, 0) AS BIGINT) AS total_bytes,
       round_even(CAST(coalesce(t.b, 0) AS DOUBLE) / 1048576, 1) AS total_mib
FROM storage_containers c LEFT JOIN t ON c.container = t.container
"""

# Objects and bytes per container and top-level folder present in the listing.
PREFIX_TOTALS_SQL = _OBJECTS + """
SELECT container, split_part(blob_name, '/', 1) AS top_folder,
       count(*) AS file_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       round_even(CAST(sum(size_bytes) AS DOUBLE) / 1048576, 1) AS total_mib
FROM o GROUP BY 1, 2
"""

# Per usable url whose requests fail: status, failures, retries, first and last try.
FAILED_URL_HISTORY_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, url, trigger, requested_at FROM fetch_requests),
w AS (SELECT url, status_code FROM remote_files WHERE status_code IS NOT NULL),
f AS (
  SELECT r.*, w.status_code FROM r LEFT JOIN w ON r.url = w.url
  WHERE r.url IS NOT NULL AND NOT regexp_matches(r.url, '^[ \t\n\v\f\r]*$'))
SELECT url, status_code, count(*) AS failed_requests,
       count(*) FILTER (WHERE trigger = 'retry') AS retries,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM f WHERE status_code IS NULL OR status_code <> 200
GROUP BY url, status_code
"""
