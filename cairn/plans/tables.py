"""Shape, profile and missing-value summaries of any domain table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import profile
from cairn.sources.tables import load


def describe_table(spark: SparkSession, base_dir: str, table: str = "employees") -> DataFrame:
    """Row count and each column's position, name and SQL type."""
    return profile.describe_table(load(spark, base_dir, table))


def profile_table(spark: SparkSession, base_dir: str, table: str = "employees") -> DataFrame:
    """Per-column missing values, distinct values, numeric moments and quartiles, and text lengths."""
    return profile.profile_table(load(spark, base_dir, table))


def null_counts(spark: SparkSession, base_dir: str, table: str = "employees") -> DataFrame:
    """Missing cells per column and in the whole table."""
    return profile.null_counts(load(spark, base_dir, table))


def null_counts_by_type(spark: SparkSession, base_dir: str, table: str = "employees") -> DataFrame:
    """Missing cells over text columns and over numeric columns."""
    return profile.null_counts_by_type(load(spark, base_dir, table))


NULL_COUNTS_SQL = """
SELECT column_name, n_null FROM (
  SELECT 1 AS o, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_null FROM employees
  UNION ALL SELECT 2, 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM employees
  UNION ALL SELECT 3, 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM employees
  UNION ALL SELECT 4, 'email', count(*) FILTER (WHERE email IS NULL) FROM employees
  UNION ALL SELECT 5, 'department', count(*) FILTER (WHERE department IS NULL) FROM employees
  UNION ALL SELECT 6, 'country', count(*) FILTER (WHERE country IS NULL) FROM employees
  UNION ALL SELECT 7, 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM employees
  UNION ALL SELECT 8, 'pay_detail_id', count(*) FILTER (WHERE pay_detail_id IS NULL) FROM employees
  UNION ALL SELECT 9, 'grade', count(*) FILTER (WHERE grade IS NULL) FROM employees
  UNION ALL SELECT 10, 'salary', count(*) FILTER (WHERE salary IS NULL) FROM employees
  UNION ALL SELECT 11, 'fte_hours', count(*) FILTER (WHERE fte_hours IS NULL) FROM employees
  UNION ALL SELECT 12, 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM employees
  UNION ALL SELECT 13, 'pension_enrol', count(*) FILTER (WHERE pension_enrol IS NULL) FROM employees)
UNION ALL
SELECT '(all)', (SELECT sum(c)::BIGINT FROM (
  SELECT count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE first_name IS NULL)
       + count(*) FILTER (WHERE last_name IS NULL) + count(*) FILTER (WHERE email IS NULL)
       + count(*) FILTER (WHERE department IS NULL) + count(*) FILTER (WHERE country IS NULL)
       + count(*) FILTER (WHERE team_id IS NULL) + count(*) FILTER (WHERE pay_detail_id IS NULL)
       + count(*) FILTER (WHERE grade IS NULL) + count(*) FILTER (WHERE salary IS NULL)
       + count(*) FILTER (WHERE fte_hours IS NULL) + count(*) FILTER (WHERE start_date IS NULL)
       + count(*) FILTER (WHERE pension_enrol IS NULL) AS c FROM employees))
"""

NULL_COUNTS_BY_TYPE_SQL = """
SELECT 'text' AS type_class, 5 AS n_columns,
       (count(*) FILTER (WHERE first_name IS NULL) + count(*) FILTER (WHERE last_name IS NULL)
        + count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE department IS NULL)
        + count(*) FILTER (WHERE country IS NULL))::BIGINT AS n_null FROM employees
UNION ALL
SELECT 'numeric', 6,
       (count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE team_id IS NULL)
        + count(*) FILTER (WHERE pay_detail_id IS NULL) + count(*) FILTER (WHERE grade IS NULL)
        + count(*) FILTER (WHERE salary IS NULL) + count(*) FILTER (WHERE fte_hours IS NULL))::BIGINT FROM employees
"""
