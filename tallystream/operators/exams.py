"""Exam report operators: join results to courses, judge students, total their points.

A joined row passes when its points are strictly above the course minimum; a
student passes when every one of their joined rows passes, so a failed attempt
fails the student even after a passing retake.  Per-student verdicts and totals
are ordinary aggregates with constant state per key, so a student with very
many rows never has to fit in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.marks import passes, percentage

# Day-first dates as written on exam result lines, with or without zero padding.
EXAM_DATE_FORMAT = "d/M/yyyy"

JOINED_COLUMNS = ["student_id", "student_name", "course_id", "exam_date", "exam_points",
                  "course_name", "mark_max", "mark_min"]


def parse_exam_dates(results: DataFrame, fmt: str = EXAM_DATE_FORMAT) -> DataFrame:
    """``exam_date`` as a date: text is trimmed of spaces and read day-first; anything else is null."""
    if dict(results.dtypes).get("exam_date") != "string":
        return results
    return results.withColumn("exam_date", F.try_to_date(F.trim(F.col("exam_date")), fmt))


def join_results_courses(results: DataFrame, courses: DataFrame) -> DataFrame:
    """Each result paired with every course row of equal, non-null ``course_id``.

    Spark broadcasts the course catalogue as long as its measured size allows it, so the
    large results side is not shuffled for the join, however skewed its course ids.
    """
    catalogue = courses.select("course_id", "course_name", "mark_max", "mark_min")
    joined = parse_exam_dates(results).join(catalogue, on="course_id", how="inner")
    return joined.select(*JOINED_COLUMNS)


def _passed(joined: DataFrame):
    return passes(joined["exam_points"], joined["mark_min"])


def _known_students(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("student_id").isNotNull())


def student_pass_flags(joined: DataFrame) -> DataFrame:
    """One row per student: ``passed`` is true when every joined row passes."""
    return (_known_students(joined)
            .groupBy("student_id")
            .agg(F.bool_and(_passed(joined)).alias("passed")))


def student_totals(joined: DataFrame) -> DataFrame:
    """One row per student: summed points and summed course maxima, as doubles."""
    return (_known_students(joined)
            .groupBy("student_id")
            .agg(F.sum("exam_points").cast("double").alias("exam_points"),
                 F.sum("mark_max").cast("double").alias("max_marks")))


def with_percentage(totals: DataFrame) -> DataFrame:
    """Adds ``percentage = exam_points / max_marks * 100``; null for a zero or null maximum."""
    return totals.withColumn("percentage", percentage(F.col("exam_points"), F.col("max_marks")))


def pass_percentage(joined: DataFrame) -> DataFrame:
    """Totals and percentage of every student who passed all exams, ascending by id.

    Verdict and totals come from one aggregate, so the report needs a single
    shuffle on ``student_id`` before the final sort.  The percentage is a ratio
    of sums, not a mean of ratios.
    """
    per_student = (_known_students(joined)
                   .groupBy("student_id")
                   .agg(F.bool_and(_passed(joined)).alias("passed"),
                        F.sum("exam_points").cast("double").alias("exam_points"),
                        F.sum("mark_max").cast("double").alias("max_marks")))
    report = per_student.where("passed").drop("passed")
    return with_percentage(report).orderBy("student_id")


def passing_student_exams(joined: DataFrame) -> DataFrame:
    """Every joined row of the students who passed all their exams, unchanged.

    One scan and one shuffle: the rows of a student meet once, and a window tells
    whether all of them passed.
    """
    all_passed = F.bool_and(_passed(joined)).over(Window.partitionBy("student_id"))
    return (_known_students(joined).withColumn("all_passed", F.coalesce(all_passed, F.lit(True)))
            .where("all_passed").select(*JOINED_COLUMNS))


def failed_student_courses(joined: DataFrame) -> DataFrame:
    """Student id, student name and course name of every failed joined row, repeats kept."""
    return (_known_students(joined)
            .where(~_passed(joined))
            .select("student_id", "student_name", "course_name"))


def course_pass_rates(joined: DataFrame) -> DataFrame:
    """Per course row: exams sat, exams passed, pass rate and distinct students.

    Every joined row of a known student counts, retakes and repeated lines
    included; ``pass_rate`` is passed over sat.  A course listed twice gives
    one row per listing.
    """
    known = _known_students(joined)
    return (known.groupBy("course_id", "course_name")
            .agg(F.count(F.lit(1)).alias("exams"),
                 F.count_if(_passed(joined)).alias("passed"),
                 F.count_distinct("student_id").alias("students"))
            .withColumn("pass_rate", F.col("passed") / F.col("exams"))
            .orderBy("course_id", "course_name"))


def _listings(courses: DataFrame) -> DataFrame:
    """Distinct course rows with ``copies``, how often each is listed."""
    return (courses.where("course_id IS NOT NULL").groupBy("course_id", "course_name", "mark_max", "mark_min")
            .agg(F.count("*").cast("int").alias("copies")))


def _per_listing(report: DataFrame) -> DataFrame:
    """Repeat each row once per listing of its course."""
    return report.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copy", "copies")


def first_attempt_pass_rates(results: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course row: how many students pass at their first attempt, and the mean points of retakes.

    Lines of one student, course and date are one attempt, scored with the most points.
    Lines without student, course or real date are left out.
    """
    attempts = (parse_exam_dates(results).where("student_id IS NOT NULL AND exam_date IS NOT NULL")
                .groupBy("student_id", "course_id", "exam_date").agg(F.max("exam_points").alias("points")))
    first = F.min(F.struct("exam_date", "points"))["points"]
    students = attempts.groupBy("student_id", "course_id").agg(
        first.alias("first"), (F.count("*") - 1).alias("retakes"),
        F.count("points").alias("scored"), F.coalesce(F.sum("points"), F.lit(0)).alias("total"))
    scored = F.sum(F.col("scored") - F.col("first").isNotNull().cast("int"))
    total = F.sum(F.col("total") - F.coalesce("first", F.lit(0)))
    rates = (students.join(_listings(courses), "course_id")
             .groupBy("course_id", "course_name", "mark_max", "mark_min", "copies")
             .agg(F.count("*").alias("first_attempts"),
                  F.count_if(passes(F.col("first"), F.col("mark_min"))).alias("first_passes"),
                  F.sum("retakes").alias("retakes"), F.try_divide(total, scored).alias("mean_retake_points")))
    return _per_listing(rates).select(
        "course_id", "course_name", "first_attempts", "first_passes",
        (F.col("first_passes") / F.col("first_attempts")).alias("first_pass_rate"),
        "retakes", "mean_retake_points")


def judge_result_lines(results: DataFrame, courses: DataFrame) -> DataFrame:
    """Result lines with the ``reason`` why a transcript can't use them; null for usable ones."""
    known = courses.select("course_id", F.lit(True).alias("known")).where("course_id IS NOT NULL").distinct()
    reason = (F.when(F.col("student_id").isNull(), "no student").when(F.col("exam_points").isNull(), "no points")
              .when(F.col("exam_date").isNull(), "no date").when(F.col("known").isNull(), "unknown course"))
    lines = parse_exam_dates(results)
    return lines.join(known, "course_id", "left").select(*lines.columns, reason.alias("reason"))


def student_transcripts(results: DataFrame, courses: DataFrame) -> DataFrame:
    """Per student and course row: attempts, best score and the date of the first pass.

    Lines of one student, course and date are one attempt, scored with the most points.
    """
    attempts = results.groupBy("student_id", "course_id", "exam_date").agg(F.max("exam_points").alias("points"))
    listed = attempts.join(_listings(courses), "course_id")
    passed = passes(F.col("points"), F.col("mark_min"))
    transcripts = listed.groupBy("student_id", "course_id", "course_name", "mark_max", "mark_min", "copies").agg(
        F.count("*").alias("attempts"), F.max("points").alias("best_points"),
        F.min(F.when(passed, F.col("exam_date"))).alias("first_passed"))
    return _per_listing(transcripts).drop("course_name")
