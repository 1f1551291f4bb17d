"""Reference SQL (DuckDB dialect) for the listing jobs over a view
``fs_listing``, using the roots and parameters of the stored listing."""

CURRENT_CTE = r"""
WITH n AS (
  SELECT CASE WHEN regexp_full_match(path, '([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?/') THEN path
              ELSE regexp_replace(path, '/$', '') END AS path,
         CASE WHEN regexp_full_match(parent, '([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?/') THEN parent
              ELSE regexp_replace(parent, '/$', '') END AS parent,
         is_dir, is_link, size, mtime_ms, listed_at
  FROM fs_listing
), cur AS (
  SELECT path, parent, is_dir, is_link, size, mtime_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, mtime_ms DESC, size DESC,
                                            parent DESC, is_dir DESC, is_link DESC) AS rn
    FROM n) WHERE rn = 1
), plan AS (
  SELECT path AS src,
         'hdfs://backup.example.invalid:8020/backup/src'
           || substr(path, length('hdfs://namenode.example.invalid:8020/data/src') + 1) AS dst,
         is_dir, size, mtime_ms
  FROM cur
  WHERE (path = 'hdfs://namenode.example.invalid:8020/data/src'
         OR starts_with(path, 'hdfs://namenode.example.invalid:8020/data/src/'))
    AND NOT is_link
), dest AS (
  SELECT path AS dst, is_dir AS dst_dir, size AS dst_size, mtime_ms AS dst_mtime FROM cur
  WHERE starts_with(path, 'hdfs://backup.example.invalid:8020/backup/src/')
), diff AS (
  SELECT coalesce(p.dst, d.dst) AS dst, p.src,
         CASE WHEN d.dst IS NULL THEN 'new' WHEN p.src IS NULL THEN 'extra'
              WHEN (p.is_dir AND d.dst_dir) OR (p.size = d.dst_size AND p.mtime_ms <= d.dst_mtime)
              THEN 'same' ELSE 'changed' END AS status,
         p.size AS src_size, d.dst_size, p.is_dir AS src_dir, d.dst_dir,
         p.mtime_ms AS src_mtime, d.dst_mtime
  FROM plan p FULL OUTER JOIN dest d ON p.dst = d.dst
)
"""

LISTING_CURRENT_SQL = CURRENT_CTE + "SELECT * FROM cur"

PLAN_COPY_SQL = CURRENT_CTE + """
SELECT src, dst, is_dir, size, dst IN (SELECT path FROM cur) AS dst_exists FROM plan
"""

REQUIRED_DIRS_SQL = CURRENT_CTE + """
SELECT DISTINCT 'hdfs://backup.example.invalid:8020/backup/' || array_to_string(segs[1:i], '/') AS dir,
       CAST(i AS INTEGER) AS depth
FROM (SELECT string_split(substr(dst, length('hdfs://backup.example.invalid:8020/backup') + 2), '/') AS segs,
             is_dir FROM plan) p,
     range(1, len(p.segs) + CASE WHEN p.is_dir THEN 1 ELSE 0 END) t(i)
"""

COPY_DIFF_SQL = CURRENT_CTE + "SELECT dst, src, status, src_size, dst_size FROM diff"

STALE_BACKUPS_SQL = CURRENT_CTE + """
SELECT dst, src, src_size - dst_size AS size_gap, src_mtime - dst_mtime AS age_ms
FROM diff WHERE status = 'changed' AND NOT src_dir AND NOT dst_dir
"""

MANIFEST_MATCH_SQL = CURRENT_CTE + """
SELECT path FROM cur
WHERE parent = 'hdfs://namenode.example.invalid:8020/data/src/logs' AND contains(path, '-0000')
"""

MANIFEST_EXCLUDE_SQL = CURRENT_CTE + """
SELECT path FROM cur
WHERE parent = 'hdfs://namenode.example.invalid:8020/data/src/logs' AND NOT contains(path, '-0000')
"""

FOLDER_SIZES_SQL = CURRENT_CTE + """
SELECT parent AS dir, CAST(sum(CASE WHEN is_dir THEN 0 ELSE size END) AS BIGINT) AS bytes,
       count(*) AS children
FROM cur GROUP BY parent
"""

TREE_SIZES_SQL = CURRENT_CTE + """
SELECT f.path AS dir, count(c.path) AS files, CAST(coalesce(sum(c.size), 0) AS BIGINT) AS bytes
FROM cur f LEFT JOIN cur c ON NOT c.is_dir AND starts_with(c.path, f.path || '/')
WHERE f.is_dir GROUP BY f.path
"""

FILE_STATS_SQL = CURRENT_CTE + """
, named AS (SELECT unnest(['hdfs://namenode.example.invalid:8020/data/src/logs',
                           'hdfs://namenode.example.invalid:8020/data/src/p00',
                           'hdfs://backup.example.invalid:8020/backup/src/logs/p00-0000001.log']) AS path)
SELECT DISTINCT c.path, c.size, c.mtime_ms FROM cur c
WHERE (c.path IN (SELECT path FROM named) AND NOT c.is_dir)
   OR c.parent IN (SELECT n.path FROM named n JOIN cur d ON d.path = n.path AND d.is_dir)
"""

LARGEST_FILE_PER_FOLDER_SQL = CURRENT_CTE + """
SELECT parent AS dir, max(size) AS max_size FROM cur WHERE NOT is_dir GROUP BY parent
"""

PATH_PARTS_SQL = CURRENT_CTE + """
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name,
       path = 'hdfs://namenode.example.invalid:8020/data/src'
         OR starts_with(path, 'hdfs://namenode.example.invalid:8020/data/src/') AS under_source
FROM cur
"""

PATH_REBASE_SQL = CURRENT_CTE + "SELECT src, dst FROM plan"

PATH_IS_UNDER_SQL = CURRENT_CTE + """
SELECT path, path = 'hdfs://namenode.example.invalid:8020/data/src'
         OR starts_with(path, 'hdfs://namenode.example.invalid:8020/data/src/') AS under_source
FROM cur
"""

PATH_QUALIFY_SQL = CURRENT_CTE + r"""
, bare AS (SELECT path, regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS p FROM cur)
SELECT path, 'hdfs://namenode.example.invalid:8020' || CASE WHEN starts_with(p, '/') THEN p ELSE '/user/jobs/' || p END AS qualified
FROM bare
"""
