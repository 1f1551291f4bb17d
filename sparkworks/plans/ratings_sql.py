"""Reference SQL (DuckDB dialect) stating what each rating query returns,
over views named after the stored tables.  Tests run these beside the
Spark jobs and compare the rows."""

AVG_RATING_BY_AGE_SQL = """
SELECT v.age, avg(r.rate) AS avg_rating
FROM film_ratings r JOIN viewers v ON r.userid = v.userid
WHERE r.movieid = 2116
GROUP BY v.age
"""

TOP_RATED_TITLES_SQL = """
SELECT f.moviename AS title, avg(r.rate) AS avg_rating, count(*) AS total
FROM film_ratings r
JOIN viewers v ON r.userid = v.userid
JOIN films f ON r.movieid = f.movieid
WHERE v.sex = 'M'
GROUP BY f.moviename
HAVING count(*) > 50
ORDER BY avg_rating DESC NULLS LAST, title ASC
LIMIT 10
"""

MOST_ACTIVE_USER_SQL = """
SELECT r.userid AS user_id, count(*) AS n
FROM film_ratings r JOIN viewers v ON r.userid = v.userid
WHERE v.sex = 'F'
GROUP BY r.userid
ORDER BY n DESC, user_id ASC
LIMIT 1
"""

USER_TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, movieid ASC) AS INTEGER) AS rank,
       movieid AS item_id, rate
FROM film_ratings WHERE userid = 3001
ORDER BY rate DESC NULLS LAST, movieid ASC
LIMIT 10
"""

AVG_RATING_FOR_ITEMS_SQL = """
SELECT f.moviename AS title, avg(r.rate) AS avg_rating
FROM film_ratings r JOIN films f ON r.movieid = f.movieid
WHERE r.movieid IN (745, 750, 904, 905, 1094, 1236, 1256, 1279, 2064, 2997)
GROUP BY f.moviename
ORDER BY avg_rating DESC NULLS LAST, title
"""

_FAVOURITES_CTE = """
WITH chosen AS (
  SELECT r.userid
  FROM film_ratings r JOIN viewers v ON r.userid = v.userid
  WHERE v.sex = 'F'
  GROUP BY r.userid
  ORDER BY count(*) DESC, r.userid ASC
  LIMIT 1
), top_items AS (
  SELECT movieid FROM film_ratings
  WHERE userid IN (SELECT userid FROM chosen)
  ORDER BY rate DESC NULLS LAST, movieid ASC
  LIMIT 10
)
"""

TOP_USER_FAVOURITES_AVG_SQL = _FAVOURITES_CTE + """
SELECT f.moviename AS title, avg(r.rate) AS avg_rating
FROM film_ratings r JOIN films f ON r.movieid = f.movieid
WHERE r.movieid IN (SELECT movieid FROM top_items)
GROUP BY f.moviename
"""

TOP_USER_FAVOURITES_ROWS_SQL = _FAVOURITES_CTE + """
SELECT f.moviename AS title
FROM film_ratings r JOIN films f ON r.movieid = f.movieid
WHERE r.movieid IN (SELECT movieid FROM top_items)
"""

MOVIE_RATING_STATS_SQL = """
SELECT r.movieid, t.title, count(*) AS ratings, count(r.rate) AS rated,
       avg(r.rate) AS avg_rating
FROM film_ratings r
LEFT JOIN (SELECT movieid, min(moviename) AS title FROM films GROUP BY movieid) t
  ON r.movieid = t.movieid
GROUP BY r.movieid, t.title
"""

RATING_HISTOGRAM_SQL = """
SELECT rate, count(*) AS n FROM film_ratings GROUP BY rate
"""

GENRE_AVG_RATING_SQL = """
SELECT g.genre, count(*) AS ratings, avg(r.rate) AS avg_rating
FROM film_ratings r
JOIN (SELECT movieid, unnest(string_split(movietype, '|')) AS genre
      FROM films WHERE movietype IS NOT NULL) g ON r.movieid = g.movieid
GROUP BY g.genre
"""

RATINGS_BY_OCCUPATION_SQL = """
SELECT v.occupation, count(*) AS ratings, avg(r.rate) AS avg_rating
FROM film_ratings r JOIN viewers v ON r.userid = v.userid
GROUP BY v.occupation
"""

USER_DISTINCT_TITLES_SQL = """
SELECT r.userid,
       coalesce(list_sort(list_distinct(list(f.moviename))), []) AS titles
FROM film_ratings r JOIN films f ON r.movieid = f.movieid
GROUP BY r.userid
"""

LATEST_RATING_PER_USER_SQL = """
SELECT userid, count(*) AS ratings,
       to_timestamp(max(CASE WHEN regexp_full_match(times, '[+-]?[0-9]{1,18}')
                             THEN CAST(times AS BIGINT) END)) AS last_rated
FROM film_ratings GROUP BY userid
"""

ORPHAN_RATINGS_SQL = """
SELECT r.userid, r.movieid, r.rate, r.times,
       r.userid NOT IN (SELECT userid FROM viewers) AS missing_user,
       r.movieid NOT IN (SELECT movieid FROM films) AS missing_movie
FROM film_ratings r
WHERE r.userid NOT IN (SELECT userid FROM viewers)
   OR r.movieid NOT IN (SELECT movieid FROM films)
"""

SHARED_TITLES_SQL = """
SELECT moviename AS title, list_sort(list(DISTINCT movieid)) AS ids
FROM films WHERE moviename IS NOT NULL
GROUP BY moviename
HAVING count(DISTINCT movieid) >= 2
"""

FILMS_AS_DELIMITED_TEXT_SQL = """
WITH l AS (
  SELECT coalesce(CAST(movieid AS VARCHAR), '') || '::' || coalesce(moviename, '') || '::'
         || coalesce(movietype, '') AS line
  FROM films
), p AS (SELECT string_split(line, '::') AS f FROM l)
SELECT TRY_CAST(nullif(f[1], '') AS BIGINT) AS movieid, nullif(f[2], '') AS moviename,
       nullif(f[3], '') AS movietype
FROM p
"""

MOVIE_RATINGS_SQL = """
SELECT movieid, count(*) AS ratings, avg(rate) AS avg_rating FROM film_ratings GROUP BY movieid
"""

COUNT_BY_KEY_SQL = "SELECT userid, count(*) AS count FROM film_ratings GROUP BY userid"

AVG_BY_KEY_SQL = "SELECT movieid, avg(rate) AS avg_rating FROM film_ratings GROUP BY movieid"

AGGREGATE_HAVING_SQL = """
SELECT movieid, avg(rate) AS avg_rating, count(*) AS total FROM film_ratings
GROUP BY movieid HAVING count(*) > 50
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT userid, movieid FROM film_ratings"

JOIN_SEMI_SQL = """
SELECT * FROM film_ratings WHERE movieid IN (SELECT movieid FROM films)
"""

TOP_K_SORTED_SQL = """
SELECT movieid, count(*) AS count FROM film_ratings GROUP BY movieid
ORDER BY count DESC, movieid LIMIT 10
"""

SIMILAR_MOVIES_SQL = """
WITH rated AS (SELECT DISTINCT movieid, userid FROM film_ratings),
sizes AS (SELECT movieid, count(*) AS viewers FROM rated GROUP BY movieid),
pairs AS (
  SELECT a.movieid, b.movieid AS similar_id, count(*) AS common
  FROM rated a JOIN rated b ON a.userid = b.userid AND a.movieid <> b.movieid
  GROUP BY a.movieid, b.movieid HAVING count(*) >= 2),
scored AS (
  SELECT p.movieid, similar_id, common, common / (x.viewers + y.viewers - common) AS similarity
  FROM pairs p JOIN sizes x ON x.movieid = p.movieid JOIN sizes y ON y.movieid = p.similar_id)
SELECT movieid, CAST(row_number() OVER w AS INT) AS rank, similar_id, common, similarity
FROM scored
WINDOW w AS (PARTITION BY movieid ORDER BY similarity DESC, similar_id)
QUALIFY rank <= 10
"""

PROJECT_ALIAS_SQL = "SELECT userid AS user_id, movieid AS item_id, rate, rate * 2 AS rate_x2 FROM film_ratings"

FILTER_EQUALS_SQL = """
SELECT userid, rate FROM film_ratings
WHERE movieid = 2116 AND userid IN (SELECT userid FROM viewers WHERE sex = 'F')
"""

FILTER_IN_LIST_SQL = """
SELECT * FROM film_ratings WHERE movieid IN (745, 750, 904, 905, 1094, 1236, 1256, 1279, 2064, 2997)
"""

JOIN_INNER_SQL = """
SELECT r.userid, movieid, rate, times, sex, age, occupation, zipcode
FROM film_ratings r JOIN viewers v ON r.userid = v.userid
"""

JOIN_STAR_SQL = """
SELECT r.movieid, r.userid, rate, times, sex, age, occupation, zipcode, moviename, movietype
FROM film_ratings r JOIN viewers v ON r.userid = v.userid JOIN films f ON r.movieid = f.movieid
"""

COLLECT_DISTINCT_SQL = """
SELECT userid, list_sort(list(DISTINCT movieid)) AS movieids FROM film_ratings GROUP BY userid
"""

ORDER_BY_SQL = """
SELECT movieid, avg(rate) AS avg_rating FROM film_ratings GROUP BY movieid
ORDER BY avg_rating DESC NULLS LAST, movieid
"""

TOP_K_ROWS_SQL = "SELECT movieid FROM film_ratings ORDER BY rate DESC NULLS LAST, movieid, userid LIMIT 10"

CTE_CHAIN_SQL = f"""
WITH chosen AS ({MOST_ACTIVE_USER_SQL})
SELECT movieid AS item_id, rate FROM film_ratings WHERE userid IN (SELECT user_id FROM chosen)
ORDER BY rate DESC NULLS LAST, movieid LIMIT 10
"""
