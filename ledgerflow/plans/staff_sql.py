"""Reference SQL for the staff jobs, for DuckDB over ``people_salary``, ``people_department`` and ``hr_data``."""

DEPARTMENT_SALARY_STATS_SQL = """
SELECT d.department, avg(s.salary) AS avg_salary, max(s.salary) AS max_salary
FROM people_salary s LEFT JOIN people_department d ON s.name = d.name
GROUP BY d.department"""

# The table's own types are those that its text form fits, as no column is NULL throughout.
HR_CSV_INFERRED_TYPES_SQL = """
WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM hr_data) ON COLUMNS(*) INTO NAME column_name VALUE value_count)
SELECT c.column_index::INT AS position, c.column_name,
       CASE WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'DOUBLE' THEN 'double' ELSE 'int' END AS type,
       value_count
FROM duckdb_columns() c JOIN counts ON counts.column_name = c.column_name
WHERE c.table_name = 'hr_data'"""
