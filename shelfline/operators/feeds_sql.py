"""Check SQL (DuckDB dialect) for the landing-area and job-start checks.

Default run dates follow the reports module: every day from the earliest to
the latest valid snapshot stamp in the listing, and, for single-date checks,
the day before the latest stamp.
"""

from shelfline.functions.paths import ROOT_PATTERN, SNAPSHOT_PATTERN

_REQUIRED = "('calendar', 'inventory', 'product', 'sales', 'store')"

_COMMON = f"""
snap AS (
  SELECT object_url, size_bytes, last_modified,
         regexp_extract(object_url, '{SNAPSHOT_PATTERN}', 1) AS feed_root,
         regexp_extract(object_url, '{SNAPSHOT_PATTERN}', 2) AS table_name,
         regexp_extract(object_url, '{SNAPSHOT_PATTERN}', 3) AS stamp
  FROM landing_objects
  WHERE regexp_matches(object_url, '{SNAPSHOT_PATTERN}')),
present AS (
  SELECT feed_root, table_name, stamp, sum(size_bytes) AS size_bytes,
         max(last_modified) AS arrived_at
  FROM snap WHERE size_bytes > 0 GROUP BY 1, 2, 3),
required AS (SELECT * FROM present WHERE table_name IN {_REQUIRED}),
roots AS (
  SELECT DISTINCT regexp_extract(object_url, '{ROOT_PATTERN}', 1) AS feed_root
  FROM landing_objects WHERE regexp_matches(object_url, '{ROOT_PATTERN}')),
stamp_dates AS (
  SELECT CAST(try_strptime(stamp, '%Y%m%d') AS DATE) AS d FROM snap),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM stamp_dates),
run_dates AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM bounds),
run_date AS (SELECT CAST(hi - INTERVAL 1 DAY AS DATE) AS r FROM bounds)
"""

PARSE_SNAPSHOT_PATH_SQL = f"""
WITH {_COMMON}
SELECT object_url, feed_root, table_name, stamp,
       feed_root || '/' || table_name || '_' || stamp || '.csv' AS snapshot_url
FROM snap
"""

FEED_READY_SQL = f"""
WITH {_COMMON}
SELECT r.feed_root, d.run_date,
       (SELECT count(*) FROM required p
        WHERE p.feed_root = r.feed_root AND p.stamp = strftime(d.run_date, '%Y%m%d')) = 5 AS ready
FROM roots r CROSS JOIN run_dates d
"""

FEED_MISSING_SQL = f"""
WITH {_COMMON},
tables AS (SELECT unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS table_name)
SELECT r.feed_root, d.run_date, t.table_name
FROM roots r CROSS JOIN run_dates d CROSS JOIN tables t
WHERE NOT EXISTS (SELECT 1 FROM required p
                  WHERE p.feed_root = r.feed_root AND p.table_name = t.table_name
                    AND p.stamp = strftime(d.run_date, '%Y%m%d'))
"""

_MANIFEST = """
manifest AS (
  SELECT feed_root, table_name, max(stamp) AS stamp,
         feed_root || '/' || table_name || '_' || max(stamp) || '.csv' AS path
  FROM required
  WHERE CAST(try_strptime(stamp, '%Y%m%d') AS DATE) <= (SELECT r FROM run_date)
  GROUP BY feed_root, table_name)
"""

FEED_MANIFEST_SQL = f"""
WITH {_COMMON}, {_MANIFEST}
SELECT feed_root, table_name, stamp, path FROM manifest
"""

_JSON = """
json AS (
  SELECT feed_root,
         '{"conf":{' || string_agg(to_json(table_name)::VARCHAR || ':' || to_json(path)::VARCHAR,
                                   ',' ORDER BY table_name) || '}}' AS manifest
  FROM manifest GROUP BY feed_root)
"""

MANIFEST_JSON_SQL = f"""
WITH {_COMMON}, {_MANIFEST}, {_JSON}
SELECT feed_root, manifest FROM json
"""

FEED_GATE_SQL = f"""
WITH {_COMMON}, {_MANIFEST}, {_JSON},
tables AS (SELECT unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS table_name),
missing AS (
  SELECT r.feed_root, list_sort(list(t.table_name)) AS missing
  FROM roots r CROSS JOIN tables t
  WHERE NOT EXISTS (SELECT 1 FROM required p
                    WHERE p.feed_root = r.feed_root AND p.table_name = t.table_name
                      AND p.stamp = strftime((SELECT r FROM run_date), '%Y%m%d'))
  GROUP BY r.feed_root)
SELECT r.feed_root, m.missing IS NULL AS ready,
       coalesce(m.missing, CAST([] AS VARCHAR[])) AS missing, j.manifest
FROM roots r
LEFT JOIN missing m ON m.feed_root = r.feed_root
LEFT JOIN json j ON j.feed_root = r.feed_root
"""

SNAPSHOT_SHRINKAGE_SQL = f"""
WITH {_COMMON},
series AS (
  SELECT *, lag(stamp) OVER w AS prev_stamp, lag(size_bytes) OVER w AS prev_size_bytes
  FROM present WINDOW w AS (PARTITION BY feed_root, table_name ORDER BY stamp))
SELECT feed_root, table_name, stamp, CAST(size_bytes AS BIGINT) AS size_bytes, prev_stamp,
       CAST(prev_size_bytes AS BIGINT) AS prev_size_bytes
FROM series WHERE size_bytes < prev_size_bytes
"""

FEED_ARRIVALS_SQL = f"""
WITH {_COMMON}
SELECT feed_root, stamp, min(arrived_at) AS first_at, max(arrived_at) AS complete_at
FROM required GROUP BY feed_root, stamp HAVING count(*) = 5
"""

LANDING_LIST_SQL = f"""
WITH {_COMMON}
SELECT object_url AS path, size_bytes AS length
FROM landing_objects
WHERE starts_with(object_url, (SELECT min(feed_root) FROM roots) || '/') AND size_bytes > 0
"""

BUSINESS_DATE_STAMP_SQL = """
SELECT trigger_id,
       strftime(timezone(zone_name, fired_at), '%Y%m%d') AS stamp
FROM (SELECT trigger_id, fired_at,
             CASE WHEN zone LIKE '+%' OR zone LIKE '-%'
                  THEN 'Etc/GMT' || CASE WHEN zone LIKE '-%' THEN '+' ELSE '-' END
                       || CAST(CAST(substr(zone, 2, 2) AS INTEGER) AS VARCHAR)
                  ELSE zone END AS zone_name
      FROM job_triggers) t
"""

SCHEDULER_DATE_STAMP_SQL = """
SELECT trigger_id,
       CASE WHEN regexp_matches(requested_ds, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN strftime(CAST(try_strptime(requested_ds, '%Y-%m-%d') AS DATE), '%Y%m%d') END AS stamp
FROM job_triggers
"""

TRIGGER_DEDUP_SQL = """
SELECT feed_root, requested_ds,
       arg_min(trigger_id, (fired_at, trigger_id)) AS first_trigger_id,
       count(*) AS starts, count(*) FILTER (WHERE source = 'manual') AS reruns,
       max(fired_at) AS last_fired_at
FROM job_triggers
WHERE requested_ds IS NOT NULL
GROUP BY feed_root, requested_ds
"""

GATE_REPLAY_SQL = f"""
WITH {_COMMON},
tables AS (SELECT unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS table_name),
starts AS (
  SELECT t.trigger_id, t.feed_root, t.fired_at, b.stamp
  FROM job_triggers t JOIN ({BUSINESS_DATE_STAMP_SQL}) b USING (trigger_id)),
arrival AS (
  SELECT s.trigger_id, s.feed_root, s.stamp, s.fired_at, t.table_name,
         min(o.last_modified) AS landed_at
  FROM starts s CROSS JOIN tables t
  LEFT JOIN snap o ON o.feed_root = s.feed_root AND o.stamp = s.stamp
       AND o.table_name = t.table_name AND o.size_bytes > 0
  GROUP BY ALL)
SELECT trigger_id, feed_root, stamp,
       CASE WHEN bool_and(coalesce(landed_at <= fired_at, false)) THEN 'launch' ELSE 'alert' END
         AS action,
       coalesce(list(table_name ORDER BY table_name)
                FILTER (NOT coalesce(landed_at <= fired_at, false)), []) AS missing,
       CASE WHEN count(landed_at) = 5 THEN max(landed_at) END AS ready_at
FROM arrival GROUP BY 1, 2, 3
"""
