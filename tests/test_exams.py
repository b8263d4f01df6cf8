import datetime

from pyspark.sql import functions as F

from tallystream import session
from tallystream.operators import exams
from tallystream.plans import exams as exam_plans
from tallystream.plans import jobs
from row_compare import duckdb_rows

RESULTS = "student_id bigint, student_name string, course_id bigint, exam_date string, exam_points int"
COURSES = "course_id bigint, course_name string, mark_max int, mark_min int"


def small_tables(spark):
    # Students, courses and scores below are made up for the test.
    results = spark.createDataFrame([
        (1, "Ann", 10, "5/6/2016", 40),       # exactly at the minimum: fails
        (1, "Ann", 11, "15/06/2016", 90),
        (2, "Bob", 10, "1/2/2016", 112),      # above the maximum: passes
        (2, "Bob", 11, "2016-03-04", 100),    # ISO date reads as null
        (3, "Cy", 10, "31/02/2016", None),    # null points fail; impossible date
        (4, "Di", 10, " 01/03/2016 ", 30),    # failed, then a passing retake
        (4, "Di", 10, "01/04/2016", 70),
        (5, "Ed", 99, "01/04/2016", 70),      # unknown course: no joined row
        (6, "Fa", 12, "01/04/2016", 5),       # course listed twice
        (7, "Gu", 13, "01/04/2016", 1),       # zero maximum
        (None, "Nobody", 10, "01/04/2016", 80),
        (8, "Ha", 10, "", 80),
        (8, "Ha", 10, "", 80),                # repeated line counts twice
    ], RESULTS)
    courses = spark.createDataFrame([
        (10, "Maths", 100, 40), (11, "Physics", 250, 60),
        (12, "Lab", 50, 0), (12, "Lab (old)", 20, 4), (13, "Empty", 0, 0),
    ], COURSES)
    return exams.join_results_courses(results, courses)


def test_join_parses_day_first_dates_and_drops_unknown_courses(spark):
    joined = small_tables(spark)
    rows = joined.where("student_id = 1").orderBy("course_id").collect()
    assert [r.exam_date for r in rows] == [datetime.date(2016, 6, 5), datetime.date(2016, 6, 15)]
    assert joined.where("student_id = 5").count() == 0
    assert joined.where("student_id = 6").count() == 2
    dates = {r.student_id: r.exam_date for r in joined.where("student_id in (2, 3)").collect()
             if r.exam_points != 112}
    assert dates == {2: None, 3: None}
    assert joined.where("student_id = 4 and exam_date = date'2016-03-01'").count() == 1


def test_pass_flags_follow_strict_minimum_and_null_rules(spark):
    flags = {r.student_id: r.passed for r in exams.student_pass_flags(small_tables(spark)).collect()}
    assert flags == {1: False, 2: True, 3: False, 4: False, 6: True, 7: True, 8: True}


def test_pass_report_is_ratio_of_sums_ordered_by_id(spark):
    report = exams.pass_percentage(small_tables(spark)).collect()
    assert [r.student_id for r in report] == [2, 6, 7, 8]
    by_id = {r.student_id: r for r in report}
    assert by_id[2].exam_points == 212.0 and by_id[2].max_marks == 350.0
    assert by_id[2].percentage == 60.57142857142858
    assert by_id[6].max_marks == 70.0 and by_id[6].exam_points == 10.0
    assert by_id[7].percentage is None
    assert by_id[8].exam_points == 160.0


def test_passing_exams_keep_whole_students_and_failures_list_every_row(spark):
    joined = small_tables(spark)
    kept = exams.passing_student_exams(joined)
    assert sorted({r.student_id for r in kept.collect()}) == [2, 6, 7, 8]
    assert kept.count() == 7
    failed = exams.failed_student_courses(joined).collect()
    assert sorted((r.student_id, r.course_name) for r in failed) == [
        (1, "Maths"), (3, "Maths"), (4, "Maths")]


def test_percentage_of_zero_or_null_maximum_is_null(spark):
    totals = spark.createDataFrame([(1, 5.0, 0.0), (2, None, 10.0), (3, 3.0, 4.0)],
                                   "student_id bigint, exam_points double, max_marks double")
    got = {r.student_id: r.percentage for r in exams.with_percentage(totals).collect()}
    assert got == {1: None, 2: None, 3: 75.0}


def test_pass_report_plan_broadcasts_courses_and_shuffles_once(spark, tables_dir):
    plan = exam_plans.pass_percentage(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pass_report_matches_sql_statement(spark, tables_dir):
    got = [tuple(r) for r in exam_plans.pass_percentage(spark, tables_dir).collect()]
    want = duckdb_rows(tables_dir, exam_plans.PASS_REPORT_SQL)
    assert got == [tuple(r) for r in want]


def test_failed_courses_match_sql_statement_on_odd_rows(spark, odd_dir):
    got = sorted(map(tuple, exam_plans.failed_student_courses(spark, odd_dir).collect()), key=repr)
    want = sorted(map(tuple, duckdb_rows(odd_dir, exam_plans.FAILED_STUDENT_COURSES_SQL)), key=repr)
    assert got == want


def test_lookup_gives_no_row_for_failing_student(spark, tables_dir):
    report = exam_plans.student_percentage_lookup(spark, tables_dir)
    assert report.count() == len(duckdb_rows(tables_dir, exam_plans.STUDENT_PERCENTAGE_LOOKUP_SQL))
    assert report.columns == ["student_id", "exam_points", "max_marks", "percentage"]
    assert report.where(F.col("percentage") < 0).count() == 0


def test_course_pass_rates_count_every_attempt(spark):
    rates = {(r.course_id, r.course_name): (r.exams, r.passed, r.students, r.pass_rate)
             for r in exams.course_pass_rates(small_tables(spark)).collect()}
    assert rates[(10, "Maths")] == (7, 4, 5, 4 / 7)
    assert rates[(12, "Lab")] == (1, 1, 1, 1.0) and rates[(12, "Lab (old)")] == (1, 1, 1, 1.0)


def test_course_pass_rates_match_sql_statement(spark, tables_dir):
    got = sorted(map(tuple, exam_plans.course_pass_rates(spark, tables_dir).collect()), key=repr)
    want = sorted((r[0], r[1], r[2], r[3], r[4], r[5]) for r in duckdb_rows(tables_dir, exam_plans.COURSE_PASS_RATES_SQL))
    assert [(g[0], g[1], g[2], g[3], g[4]) for g in got] == [(w[0], w[1], w[2], w[3], w[4]) for w in sorted(want, key=repr)]


def test_transcripts_of_more_results_take_more_tasks(spark, scratch, monkeypatch):
    for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        monkeypatch.setitem(session.SMALL_PARTS, f"spark.sql.adaptive.{name}", "32k")
    # Made up for the test: 100,000 students with one exam each.
    (spark.range(100_000).selectExpr("id AS student", "'Ann' AS name", "10 AS course", "'5/6/2016' AS day", "id % 100 AS points")
     .write.csv(f"{scratch}/results", header=True))
    spark.createDataFrame([(10, "Law", 100, 40)], COURSES).write.csv(f"{scratch}/courses", header=True)
    names = list(session.SMALL_PARTS)
    before = [spark.conf.get(name, None) for name in names]
    jobs.student_transcript_job(spark, f"{scratch}/results", f"{scratch}/courses", f"{scratch}/out", f"{scratch}/unusable")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 100_000
    assert len(out.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [spark.conf.get(name, None) for name in names] == before
