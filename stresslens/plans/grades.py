"""Grade lab: filters and means over graded student records, names and flags as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.operators.aggregates import cohort, group_mean, mean_where
from stresslens.recipes import TOP_GRADE
from stresslens.sources.tables import read_table


def _grades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grade_records")


def grade_means_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total grade of records flagged failed and of those flagged passed, in one pass."""
    return mean_where(_grades(spark, folder), "TotalGrades",
                      {"Avg_Failed": F.col("isPass") == F.lit(False), "Avg_Passed": F.col("isPass") == F.lit(True)})


def grade_mean_by_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total grade per pass flag value (NULL is a group)."""
    return group_mean(_grades(spark, folder), ["isPass"], "TotalGrades", mean_name="Average_Grade")


def top_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a total grade strictly above 90."""
    return cohort(_grades(spark, folder), F.col("TotalGrades") > TOP_GRADE)


def passed_students(spark: SparkSession, folder: str) -> DataFrame:
    """Records flagged as passed (the flag is trusted as recorded)."""
    return cohort(_grades(spark, folder), F.col("isPass") == F.lit(True))


def failed_students(spark: SparkSession, folder: str) -> DataFrame:
    """Records flagged as failed (the flag is trusted as recorded)."""
    return cohort(_grades(spark, folder), F.col("isPass") == F.lit(False))


# ---- Expected-result SQL (DuckDB dialect) --------------------------------------------

GRADE_MEANS_BY_OUTCOME_SQL = """
SELECT avg(TotalGrades) FILTER (WHERE isPass = false) AS Avg_Failed,
       avg(TotalGrades) FILTER (WHERE isPass = true) AS Avg_Passed FROM grade_records
"""
GRADE_MEAN_BY_PASS_SQL = "SELECT isPass, avg(TotalGrades) AS Average_Grade FROM grade_records GROUP BY isPass"
TOP_GRADES_SQL = "SELECT * FROM grade_records WHERE TotalGrades > 90"
PASSED_STUDENTS_SQL = "SELECT * FROM grade_records WHERE isPass"
FAILED_STUDENTS_SQL = "SELECT * FROM grade_records WHERE NOT isPass"
