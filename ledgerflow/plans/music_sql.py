"""Reference SQL for the music jobs, for DuckDB over ``songs`` and ``artists``."""

COUNTRY_ARTIST_SUMMARY_SQL = """
SELECT country, count(*) AS artist_rows, max(name) AS max_name FROM artists GROUP BY country"""

POPULAR_ARTIST_DURATION_SQL = """
SELECT s.artist_name, sum(s.song_duration) AS total_duration
FROM songs s JOIN artists a ON s.artist_name = a.name
WHERE a.followers > 50000000
GROUP BY s.artist_name"""

ARTIST_SONG_STATS_SQL = """
WITH a AS (SELECT artist_id, any_value(name) AS name FROM artists GROUP BY artist_id)
SELECT a.artist_id, a.name, count(s.artist_name) AS songs, avg(s.song_duration) AS avg_duration,
       max(s.song_duration) AS max_duration
FROM a LEFT JOIN songs s ON s.artist_name = a.name
GROUP BY a.artist_id, a.name"""

TOP_ARTIST_FREQUENCIES_SQL = """
SELECT artist_name, songs, rank FROM (
  SELECT artist_name, count(*) AS songs,
         row_number() OVER (ORDER BY count(*) DESC, artist_name ASC NULLS FIRST) AS rank
  FROM songs GROUP BY artist_name)
WHERE rank <= 20"""

SKEW_SAFE_KEY_COUNT_SQL = """
SELECT artist_name, count(*) AS songs FROM songs GROUP BY artist_name"""

SONG_NAME_ID_LABEL_SQL = """
SELECT song_id, song_name || '-' || song_id::VARCHAR AS label FROM songs"""

APPROX_TOP_ARTISTS_SQL = """
WITH c AS (SELECT artist_name, count(*) AS n FROM songs WHERE artist_name IS NOT NULL GROUP BY 1)
SELECT artist_name, n::DOUBLE AS approx_songs FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)"""

_SPACE = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _folded(name: str) -> str:
    return f"lower(regexp_replace({name}, '^{_SPACE}+|{_SPACE}+$', '', 'g'))"


UNMATCHED_CHART_ARTISTS_SQL = f"""
WITH listed AS (SELECT DISTINCT name FROM artists),
  meant AS (SELECT {_folded('name')} AS folded, min(name) AS suggested_name FROM listed GROUP BY ALL HAVING count(*) = 1),
  chart AS (SELECT artist_name, count(DISTINCT song_id) AS songs FROM songs
            WHERE artist_name IS NULL OR artist_name NOT IN (SELECT name FROM listed WHERE name IS NOT NULL) GROUP BY ALL)
SELECT artist_name, songs, suggested_name FROM chart LEFT JOIN meant ON {_folded('artist_name')} = folded"""

CHART_DAY_TOTALS_SQL = """
WITH entries AS (SELECT chart_date, song_id, max(song_duration) AS song_duration, max(added_at) AS added_at
                 FROM songs GROUP BY ALL)
SELECT chart_date, count(*) AS songs, sum(song_duration)::BIGINT AS total_duration, max(added_at) AS last_added
FROM entries GROUP BY chart_date"""

MISSPELT_CHART_ARTISTS_SQL = f"""
WITH chart AS (SELECT {_folded('artist_name')} AS chart_name, count(DISTINCT song_id) AS songs FROM songs GROUP BY 1),
  listed AS (SELECT DISTINCT {_folded('name')} AS listed_name FROM artists),
  near AS (SELECT *, levenshtein(chart_name, listed_name) AS distance FROM chart JOIN listed
           ON abs(length(chart_name) - length(listed_name)) <= 2 AND levenshtein(chart_name, listed_name) <= 2
           WHERE chart_name <> '' AND listed_name <> '')
SELECT chart_name, listed_name, distance::INT AS distance, songs FROM near
QUALIFY distance = min(distance) OVER (PARTITION BY chart_name) AND distance > 0"""

ARTIST_WEEKLY_CHART_SQL = """
WITH weekly AS (SELECT date_trunc('week', chart_date)::DATE AS week_start, artist_name, count(DISTINCT song_id) AS songs
                FROM songs WHERE artist_name IS NOT NULL GROUP BY ALL),
  ranked AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY songs DESC) AS rank,
                    week_start - 7 * row_number() OVER (PARTITION BY artist_name ORDER BY week_start)::INT AS since FROM weekly)
SELECT r.week_start, r.artist_name, r.songs, r.rank, p.rank AS previous_rank,
       row_number() OVER (PARTITION BY r.artist_name, r.since ORDER BY r.week_start) AS weeks_in_row
FROM ranked r LEFT JOIN ranked p ON p.artist_name = r.artist_name AND p.week_start = r.week_start - 7"""
