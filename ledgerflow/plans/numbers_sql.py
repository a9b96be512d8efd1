"""Reference SQL for the number-array jobs, for DuckDB over ``array_text``.

DuckDB concatenates the chunks into one text; that is fine for a check of
small tables, though not how the Spark jobs work.
"""

SEQUENCE_PARSE_SQL = r"""
WITH t AS (SELECT string_agg(chunk, '' ORDER BY chunk_no) AS s FROM array_text),
  f AS (SELECT regexp_replace(x, '^\s+|\s+$', '', 'g') AS v, i
        FROM t, LATERAL (SELECT unnest(string_split(s, ';')) AS x,
                                unnest(generate_series(1, len(string_split(s, ';')))) AS i))
SELECT row_number() OVER (ORDER BY i) AS pos, v::BIGINT AS value FROM f WHERE v <> ''"""

KTH_FROM_END_SQL = f"""
WITH s AS ({SEQUENCE_PARSE_SQL})
SELECT pos, value FROM s WHERE pos = (SELECT count(*) FROM s) - 11 + 1"""

ARRAY_STATS_SQL = f"""
WITH s AS ({SEQUENCE_PARSE_SQL})
SELECT count(*) AS n, sum(value) AS total, sum(value::HUGEINT * value)::DECIMAL(38,0) AS sum_squares
FROM s"""
