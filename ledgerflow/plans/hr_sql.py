"""Reference SQL for the HR reports, for DuckDB over ``hr_data``."""

TRAINING_SCORE_RANK_SQL = """
SELECT employee_id, education, gender, avg_training_score,
       CASE WHEN education IS NULL THEN 'No info'
            ELSE (dense_rank() OVER (PARTITION BY education, gender
                                     ORDER BY avg_training_score DESC NULLS LAST))::VARCHAR END AS rank
FROM hr_data"""

EMPLOYEE_AGE_STATS_SQL = """
WITH g AS (
  SELECT department, education, gender, min(age) AS lo, max(age) AS hi,
         (sum(age) * 200 + count(age)) // (2 * count(age)) AS k
  FROM hr_data GROUP BY ALL)
SELECT department, education, gender,
       CASE WHEN education IS NULL THEN 'No info' ELSE lo::VARCHAR END AS min_age,
       CASE WHEN education IS NULL THEN 'No info' ELSE hi::VARCHAR END AS max_age,
       CASE WHEN education IS NULL THEN 'No info' ELSE (k / 100)::DOUBLE::VARCHAR END AS avg_age
FROM g
ORDER BY department NULLS FIRST, education NULLS FIRST, gender NULLS FIRST"""
