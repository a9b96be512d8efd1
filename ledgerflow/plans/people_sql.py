"""Reference SQL for the people jobs, for DuckDB over ``people``."""

_TYPED = r"""
  typed AS (
    SELECT full_name,
           CASE WHEN regexp_full_match(age, '[0-9]+') THEN try_cast(age AS INTEGER) END AS age,
           city, hobby, phone, file_name
    FROM people)"""

PEOPLE_TYPED_LOAD_SQL = f"WITH {_TYPED} SELECT * FROM typed"

PHONE_FORMAT_CHECK_SQL = """
SELECT count(*) AS total,
       count_if(NOT coalesce(starts_with(phone, '+7') AND length(phone) = 12, false)) AS invalid,
       count_if(NOT coalesce(starts_with(phone, '+7') AND length(phone) = 12, false)) = 0 AS all_valid
FROM people"""

NAME_CONTAINS_FILTER_SQL = f"WITH {_TYPED} SELECT * FROM typed WHERE contains(full_name, 'Петр ')"

AGE_RANGE_FILTER_SQL = f"WITH {_TYPED} SELECT * FROM typed WHERE age BETWEEN 20 AND 30"

CITY_MEMBERS_FILTER_SQL = f"""WITH {_TYPED}
SELECT * FROM typed WHERE city IN ('Новоозёрск', 'Красноярск', 'Белоречье', 'г. Новоозёрск')"""

CITY_COUNTS_HAVING_SQL = """
SELECT city, count(*) AS people FROM people GROUP BY city HAVING count(*) > 3"""

CITY_AVG_AGE_SQL = f"WITH {_TYPED} SELECT city, avg(age) AS avg_age FROM typed GROUP BY city"

SURNAME_EXTRACT_SQL = f"""WITH {_TYPED}
SELECT *, nullif(regexp_extract(full_name, '^[\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}\\x{{0085}}]*([^\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}\\x{{0085}}]+)', 1), '') AS surname
FROM typed"""

UNION_CITY_STATS_SQL = f"""WITH {_TYPED},
  stacked AS (SELECT * FROM typed WHERE file_name = 'people_a.csv'
              UNION ALL SELECT * FROM typed WHERE file_name = 'people_b.csv'),
  words AS (SELECT city, age,
                   list_filter(regexp_split_to_array(coalesce(full_name, ''), '[\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}\\x{{0085}}]+'), lambda x: x <> '') AS w
            FROM stacked),
  per_city AS (SELECT city, avg(age) AS avg_age, count_if(len(w) >= 2) AS first_names
               FROM words GROUP BY city)
SELECT rank, city, avg_age, first_names FROM (
  SELECT row_number() OVER (ORDER BY first_names DESC, city ASC NULLS FIRST) AS rank, *
  FROM per_city) WHERE rank <= 5 ORDER BY rank"""

PEOPLE_CSV_EXPORT_SQL = "SELECT full_name, age, city, hobby, phone, file_name FROM people"

PEOPLE_PHONE_REPAIR_SQL = r"""
SELECT full_name, phone, CASE WHEN regexp_full_match(bare, '(\+7|7|8)[0-9]{10}') THEN '+7' || right(bare, 10) END AS clean_phone,
       file_name
FROM (SELECT *, regexp_replace(phone, '[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}()-]', '', 'g') AS bare
      FROM people)"""
