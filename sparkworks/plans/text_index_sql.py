"""Reference SQL (DuckDB dialect) stating what each text query returns,
over a view ``doc_files``.  Tests compare the Spark jobs with it."""

WORD_TOKENS_CTE = r"""
WITH t AS (
  SELECT path, unnest(list_filter(regexp_split_to_array(
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END,
           '[ \t\n\r\f]+'), lambda x: x <> '')) AS word
  FROM doc_files
)
"""

INDEX_TOKENS_CTE = r"""
WITH t AS (
  SELECT string_split(path, '/')[-1] AS doc,
         unnest(CASE WHEN content = '' THEN ['']
                     WHEN rtrim(content, ' ') = '' THEN []
                     ELSE string_split(rtrim(content, ' '), ' ') END) AS word
  FROM doc_files
), tf AS (SELECT word, doc, count(*) AS tf FROM t GROUP BY word, doc)
"""

WORD_COUNT_SQL = WORD_TOKENS_CTE + "SELECT word, count(*) AS n FROM t GROUP BY word"

TERM_FREQUENCY_SQL = INDEX_TOKENS_CTE + "SELECT word, doc, tf FROM tf"

INVERTED_INDEX_SQL = INDEX_TOKENS_CTE + """
SELECT word, list_sort(list({'doc': doc, 'tf': tf})) AS postings FROM tf GROUP BY word
"""

INVERTED_INDEX_TEXT_SQL = INDEX_TOKENS_CTE + """
SELECT word || ':' || string_agg('(' || doc || ',' || CAST(tf AS VARCHAR) || ')', ',' ORDER BY doc) AS line
FROM tf GROUP BY word
"""

DOCUMENT_FREQUENCY_SQL = WORD_TOKENS_CTE + """
SELECT word, count(DISTINCT path) AS docs, count(*) AS n FROM t GROUP BY word
"""

TOP_WORDS_SQL = WORD_TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word ASC LIMIT 20
"""

FILE_HEADERS_SQL = r"""
SELECT path, CASE WHEN regexp_full_match(regexp_extract(content, '^[^\r\n]*'), '[ \t\n\r\f\x0B]*')
                  THEN NULL ELSE regexp_extract(content, '^[^\r\n]*') END AS header
FROM doc_files
"""

FILE_LINES_SQL = r"""
WITH s AS (SELECT path, content, string_split(content, chr(10)) AS pieces FROM doc_files),
k AS (SELECT path, CASE WHEN content = '' OR ends_with(content, chr(10))
                        THEN pieces[1:len(pieces) - 1] ELSE pieces END AS pieces FROM s)
SELECT path, CAST(generate_subscripts(pieces, 1) - 1 AS BIGINT) AS pos, unnest(pieces) AS line FROM k
"""

EXPLODE_TOKENS_SQL = WORD_TOKENS_CTE + "SELECT path, word FROM t"

TOKENIZE_WHITESPACE_SQL = r"""
SELECT path, list_filter(regexp_split_to_array(
         CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END,
         '[ \t\n\r\f]+'), lambda x: x <> '') AS tokens
FROM doc_files
"""

SPLIT_LITERAL_SQL = """
SELECT path, CASE WHEN content = '' THEN ['']
                  WHEN rtrim(content, ' ') = '' THEN []
                  ELSE string_split(rtrim(content, ' '), ' ') END AS tokens
FROM doc_files
"""

UTF8_ROUNDTRIP_SQL = "SELECT path, octet_length(encode(content)) AS bytes, true AS same FROM doc_files"
