"""Exam report queries over a folder holding ``exam_results`` and ``courses`` tables.

Results carry their exam date as written (day-first text); the join parses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import exams, ordering
from tallystream.sources.tables import load_table


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exams.join_results_courses(load_table(spark, tables_dir, "exam_results"),
                                      load_table(spark, tables_dir, "courses"))


def join_results_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam result paired with its course row(s)."""
    return _joined(spark, tables_dir)


def student_pass_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student, whether every exam is strictly above its course minimum."""
    return exams.student_pass_flags(_joined(spark, tables_dir))


def student_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student, summed points and summed course maxima."""
    return exams.student_totals(_joined(spark, tables_dir))


def with_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-student totals with their percentage."""
    return exams.with_percentage(exams.student_totals(_joined(spark, tables_dir)))


def pass_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and percentage of every student who passed all exams, by id."""
    return exams.pass_percentage(_joined(spark, tables_dir))


def passing_student_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All joined exam rows of the students who passed everything."""
    return exams.passing_student_exams(_joined(spark, tables_dir))


def failed_student_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student and course name of every failed exam."""
    return exams.failed_student_courses(_joined(spark, tables_dir))


def student_percentage_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pass-report row of the student with the smallest id in the results.

    A failing or unknown student gives no row.
    """
    results = load_table(spark, tables_dir, "exam_results")
    student = results.agg(F.min("student_id")).first()[0]
    report = exams.pass_percentage(_joined(spark, tables_dir))
    return ordering.lookup_by_key(report, "student_id", student)


def course_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course listing: exams sat, passed, pass rate and distinct students."""
    return exams.course_pass_rates(_joined(spark, tables_dir))


def first_attempt_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course listing, the pass rate of first attempts and the mean points of retakes."""
    return exams.first_attempt_pass_rates(load_table(spark, tables_dir, "exam_results"),
                                          load_table(spark, tables_dir, "courses"))


# DuckDB restatements of the queries above, over views named after the tables.
# Each result joined to every course row of its id; dates read day-first.
JOINED_RESULTS_SQL = r"""
WITH joined AS (
  SELECT r.student_id, r.student_name, r.course_id,
         CAST(try_strptime(trim(r.exam_date), '%d/%m/%Y') AS DATE) AS exam_date,
         r.exam_points, c.course_name, c.mark_max, c.mark_min
  FROM exam_results r JOIN courses c ON r.course_id = c.course_id
)
"""

JOIN_RESULTS_COURSES_SQL = JOINED_RESULTS_SQL + "SELECT * FROM joined"

STUDENT_PASS_FLAGS_SQL = JOINED_RESULTS_SQL + """
SELECT student_id, bool_and(coalesce(exam_points > mark_min, false)) AS passed
FROM joined WHERE student_id IS NOT NULL GROUP BY student_id
"""

STUDENT_TOTALS_SQL = JOINED_RESULTS_SQL + """
SELECT student_id, CAST(sum(exam_points) AS DOUBLE) AS exam_points,
       CAST(sum(mark_max) AS DOUBLE) AS max_marks
FROM joined WHERE student_id IS NOT NULL GROUP BY student_id
"""

STUDENT_PERCENTAGES_SQL = JOINED_RESULTS_SQL + """
SELECT student_id, CAST(sum(exam_points) AS DOUBLE) AS exam_points,
       CAST(sum(mark_max) AS DOUBLE) AS max_marks,
       CASE WHEN sum(mark_max) = 0 THEN NULL
            ELSE CAST(sum(exam_points) AS DOUBLE) / CAST(sum(mark_max) AS DOUBLE) * 100 END AS percentage
FROM joined WHERE student_id IS NOT NULL GROUP BY student_id
"""

PASS_REPORT_SQL = JOINED_RESULTS_SQL + """
SELECT student_id, CAST(sum(exam_points) AS DOUBLE) AS exam_points,
       CAST(sum(mark_max) AS DOUBLE) AS max_marks,
       CASE WHEN sum(mark_max) = 0 THEN NULL
            ELSE CAST(sum(exam_points) AS DOUBLE) / CAST(sum(mark_max) AS DOUBLE) * 100 END AS percentage
FROM joined WHERE student_id IS NOT NULL
GROUP BY student_id
HAVING bool_and(coalesce(exam_points > mark_min, false))
ORDER BY student_id
"""

PASSING_STUDENT_EXAMS_SQL = JOINED_RESULTS_SQL + """
SELECT * FROM joined
WHERE student_id IN (SELECT student_id FROM joined WHERE student_id IS NOT NULL
                     GROUP BY student_id HAVING bool_and(coalesce(exam_points > mark_min, false)))
"""

FAILED_STUDENT_COURSES_SQL = JOINED_RESULTS_SQL + """
SELECT student_id, student_name, course_name FROM joined
WHERE student_id IS NOT NULL AND NOT coalesce(exam_points > mark_min, false)
"""

STUDENT_PERCENTAGE_LOOKUP_SQL = f"""
SELECT * FROM ({PASS_REPORT_SQL}) report
WHERE student_id = (SELECT min(student_id) FROM exam_results)
"""

COURSE_PASS_RATES_SQL = JOINED_RESULTS_SQL + """
SELECT course_id, course_name, count(*) AS exams,
       count(*) FILTER (WHERE coalesce(exam_points > mark_min, false)) AS passed,
       count(DISTINCT student_id) AS students,
       count(*) FILTER (WHERE coalesce(exam_points > mark_min, false)) / count(*) AS pass_rate
FROM joined WHERE student_id IS NOT NULL
GROUP BY course_id, course_name
"""

# Lines of one student, course and day are one attempt.
ATTEMPTS_SQL = r"""
WITH lines AS (
  SELECT student_id, course_id, CAST(try_strptime(trim(exam_date), '%d/%m/%Y') AS DATE) AS exam_date, exam_points
  FROM exam_results WHERE student_id IS NOT NULL AND course_id IS NOT NULL
), attempts AS (
  SELECT student_id, course_id, exam_date, max(exam_points) AS points
  FROM lines WHERE exam_date IS NOT NULL GROUP BY ALL
), listed AS (SELECT *, row_number() OVER () AS listing FROM courses)
"""

FIRST_ATTEMPT_PASS_RATES_SQL = ATTEMPTS_SQL + """, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY exam_date) AS attempt FROM attempts
)
SELECT course_id, any_value(course_name) AS course_name, count(*) FILTER (WHERE attempt = 1) AS first_attempts,
       count(*) FILTER (WHERE attempt = 1 AND points > mark_min) AS first_passes,
       count(*) FILTER (WHERE attempt = 1 AND points > mark_min) / count(*) FILTER (WHERE attempt = 1) AS first_pass_rate,
       count(*) FILTER (WHERE attempt > 1) AS retakes, avg(points) FILTER (WHERE attempt > 1) AS mean_retake_points
FROM numbered JOIN listed USING (course_id) GROUP BY course_id, listing
"""

STUDENT_TRANSCRIPTS_SQL = ATTEMPTS_SQL.replace("WHERE exam_date IS NOT NULL", "WHERE exam_date IS NOT NULL AND exam_points IS NOT NULL") + """
SELECT student_id, course_id, mark_max, mark_min, count(*) AS attempts, max(points) AS best_points,
       min(exam_date) FILTER (WHERE points > mark_min) AS first_passed
FROM attempts JOIN listed USING (course_id) GROUP BY student_id, course_id, listing, mark_max, mark_min
"""
