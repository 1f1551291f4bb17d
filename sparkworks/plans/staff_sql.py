"""Reference SQL (DuckDB dialect) for the staff queries."""

SALARY_BAND_NAMES_SQL = "SELECT name FROM staff WHERE sal > 1000 AND sal < 2000"

JOBS_EXCEPT_SQL = """
SELECT job FROM staff WHERE sal > 1000 AND deptno = 10
EXCEPT
SELECT job FROM contractors WHERE sal > 2000
"""

GENERATED_IDS_SQL = """
SELECT range AS id, 'n-' || CAST(range AS VARCHAR) AS name, CAST(range AS DOUBLE) AS id2
FROM range((SELECT count(*) FROM staff))
"""

RANGE_SOURCE_SQL = "SELECT range AS id FROM range((SELECT count(*) FROM staff))"

ARITHMETIC_CAST_SQL = """
SELECT range AS id, range + 1 AS next_id, range * 3 AS tripled, CAST(range AS DOUBLE) AS id2
FROM range((SELECT count(*) FROM staff))
"""

CONCAT_STRINGS_SQL = """
SELECT coalesce(name, '') || '/' || coalesce(CAST(deptno AS VARCHAR), '') AS label FROM staff
"""
