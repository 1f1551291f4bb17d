"""Reference SQL (DuckDB dialect) for the cell-table queries over a view
``cell_mutations``.  It replays the log with window functions, a different
route to the same state than the aggregate-based jobs."""

_VALID_CTE = """
WITH m AS (SELECT DISTINCT seq, op, row_key, family, qualifier, value FROM cell_mutations {where}),
v AS (
  SELECT * FROM m
  WHERE (op = 'delete' AND row_key IS NOT NULL)
     OR (op = 'put' AND row_key IS NOT NULL AND family IN ('info', 'score')
         AND qualifier IS NOT NULL AND value IS NOT NULL)
), last_put AS (
  SELECT row_key, family, qualifier, value, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
    FROM v WHERE op = 'put') WHERE rn = 1
), state AS (
  SELECT p.* FROM last_put p
  WHERE NOT EXISTS (SELECT 1 FROM v d WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.seq > p.seq)
)
"""

STATE_CTE = _VALID_CTE.format(where="")

CELLS_APPLY_MUTATIONS_SQL = STATE_CTE + "SELECT row_key, family, qualifier, value, seq FROM state"

CELLS_SNAPSHOT_AS_OF_SQL = _VALID_CTE.format(where="WHERE seq < 162509760000000000") + \
    "SELECT row_key, family, qualifier, value, seq FROM state"

CELLS_GET_ROWS_SQL = STATE_CTE + """
SELECT row_key, family, qualifier, value FROM state
WHERE row_key IN ('student_00_000001', 'student_00_000002', 'student_99_999999')
"""

CELLS_FAMILY_COUNTS_SQL = STATE_CTE + """
SELECT family, qualifier, count(*) AS cells, count(DISTINCT row_key) AS rows
FROM state GROUP BY family, qualifier
"""

CELLS_ROW_VIEW_SQL = STATE_CTE + """
, fam AS (SELECT row_key, family, map_from_entries(list((qualifier, value))) AS q
          FROM state GROUP BY row_key, family)
SELECT row_key, map_from_entries(list((family, q))) AS cells FROM fam GROUP BY row_key
"""

CELLS_REJECTED_MUTATIONS_SQL = """
SELECT DISTINCT seq, op, row_key, family, qualifier,
  CASE WHEN op IS NULL OR op NOT IN ('put', 'delete') THEN 'bad_op'
       WHEN row_key IS NULL THEN 'no_row_key'
       WHEN op = 'put' AND (family IS NULL OR family NOT IN ('info', 'score')) THEN 'undeclared_family'
       WHEN op = 'put' AND qualifier IS NULL THEN 'no_qualifier'
       WHEN op = 'put' AND value IS NULL THEN 'no_value' END AS reason
FROM cell_mutations
WHERE op IS NULL OR op NOT IN ('put', 'delete') OR row_key IS NULL
   OR (op = 'put' AND (family IS NULL OR family NOT IN ('info', 'score')
                       OR qualifier IS NULL OR value IS NULL))
"""

CELLS_DELETE_SQL = f"""
SELECT * FROM ({CELLS_APPLY_MUTATIONS_SQL})
WHERE row_key NOT IN ('student_00_000001', 'student_00_000002', 'student_99_999999')
"""
