"""Reference SQL (DuckDB dialect) stating what each traffic query returns,
over a view ``flow_lines``.  Tests compare the Spark jobs with it."""

PARSED_FLOW_LINES_CTE = r"""
WITH p AS (
  SELECT log_file, line_no, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS body
  FROM flow_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(body, '\t+$', '') = '' THEN []
                 ELSE string_split(regexp_replace(body, '\t+$', ''), chr(9)) END AS fl
  FROM p
), c AS (
  SELECT *, len(fl) AS nf,
    CASE WHEN len(fl) >= 10 AND regexp_full_match(fl[9], ' *[+-]?[0-9]+ *')
         THEN TRY_CAST(trim(fl[9]) AS BIGINT) END AS up,
    CASE WHEN len(fl) >= 10 AND regexp_full_match(fl[10], ' *[+-]?[0-9]+ *')
         THEN TRY_CAST(trim(fl[10]) AS BIGINT) END AS down,
    fl[2] AS subscriber,
    nullif(fl[5], '') AS host,
    nullif(fl[6], '') AS category,
    CASE WHEN regexp_full_match(fl[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(fl[1]) AS BIGINT) END AS ts_ms
  FROM f
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(body, '[ \t\n\r\f\x0B]*') THEN 'blank'
                 WHEN nf < 10 THEN 'short'
                 WHEN up IS NULL OR down IS NULL THEN 'bad_number' END AS reason
  FROM c
), counted AS (SELECT * FROM parsed WHERE reason IS NULL)
"""

TRAFFIC_TOTALS_SQL = PARSED_FLOW_LINES_CTE + """
SELECT subscriber, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM counted GROUP BY subscriber
"""

TRAFFIC_BAD_LINES_SQL = PARSED_FLOW_LINES_CTE + """
SELECT log_file, line_no, reason, line FROM parsed WHERE reason IS NOT NULL
"""

TRAFFIC_TOP_SUBSCRIBERS_SQL = PARSED_FLOW_LINES_CTE + """
, t AS (SELECT subscriber, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
               CAST(sum(up) + sum(down) AS BIGINT) AS total FROM counted GROUP BY subscriber)
SELECT CAST(row_number() OVER (ORDER BY total DESC, subscriber ASC) AS INTEGER) AS rank,
       subscriber, up, down, total
FROM t ORDER BY total DESC, subscriber ASC LIMIT 10
"""

TRAFFIC_BY_HOST_SQL = PARSED_FLOW_LINES_CTE + """
SELECT host, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM counted GROUP BY host
"""

TRAFFIC_BY_CATEGORY_SQL = PARSED_FLOW_LINES_CTE + """
SELECT category, count(*) AS lines, count(DISTINCT subscriber) AS subscribers,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM counted GROUP BY category
"""

TRAFFIC_HOURLY_SQL = PARSED_FLOW_LINES_CTE + """
SELECT make_timestamp((ts_ms - (ts_ms % 3600000 + 3600000) % 3600000) * 1000) AS hour,
       count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM counted WHERE ts_ms IS NOT NULL GROUP BY 1
"""

TRAFFIC_FILE_AUDIT_SQL = PARSED_FLOW_LINES_CTE + """
SELECT log_file, count(*) AS rows, count(DISTINCT line_no) AS line_numbers,
       count(*) FILTER (WHERE reason IS NULL) AS counted,
       count(*) > count(DISTINCT line_no) AS repeated
FROM parsed GROUP BY log_file
"""

TRAFFIC_TOTALS_TEXT_SQL = PARSED_FLOW_LINES_CTE + """
SELECT subscriber || chr(9) || CAST(sum(up) AS BIGINT) || ' ' || CAST(sum(down) AS BIGINT)
       || ' ' || CAST(sum(up) + sum(down) AS BIGINT) AS line
FROM counted GROUP BY subscriber
"""

SUM_BY_KEY_SQL = PARSED_FLOW_LINES_CTE + """
SELECT subscriber, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down
FROM counted GROUP BY subscriber
"""

FILTER_NON_BLANK_SQL = PARSED_FLOW_LINES_CTE + """
SELECT log_file, line_no, line FROM parsed WHERE reason IS DISTINCT FROM 'blank'
"""

FILTER_MIN_FIELDS_SQL = PARSED_FLOW_LINES_CTE + "SELECT log_file, line_no, line FROM parsed WHERE nf >= 10"

PROJECT_FIELDS_SQL = PARSED_FLOW_LINES_CTE + """
SELECT subscriber, fl[9] AS up_text, fl[10] AS down_text FROM parsed WHERE nf >= 10
"""

PARSE_INT_SQL = PARSED_FLOW_LINES_CTE + "SELECT subscriber, up, down FROM parsed WHERE nf >= 10"
