"""Batch job entry points that read files and save their results.

Each takes input and output locations, so the same job runs on a laptop
folder or a cluster file system.  Word-count jobs write their result as one
sorted part and refuse to overwrite an existing output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import edit_reports, exams, words
from tallystream.operators.groups import editor_articles, editor_groups
from tallystream.operators.passages import copied_passages
from tallystream.session import in_small_parts, many_files_by_task
from tallystream.sinks.files import write_counts_csv, write_counts_text
from tallystream.sources.files import (read_courses_csv, read_exam_results_csv, read_text_lines,
                                       read_whole_files)


def _joined_from_csv(spark: SparkSession, results_path: str, courses_path: str) -> DataFrame:
    return exams.join_results_courses(read_exam_results_csv(spark, results_path),
                                      read_courses_csv(spark, courses_path))


def exam_pass_report_job(spark: SparkSession, results_path: str, courses_path: str) -> DataFrame:
    """Pass report from header CSV files of exam results and courses, ordered by student id."""
    return exams.pass_percentage(_joined_from_csv(spark, results_path, courses_path))


def failed_exams_report_job(spark: SparkSession, results_path: str, courses_path: str) -> DataFrame:
    """Student and course names of every failed exam, from header CSV files."""
    return exams.failed_student_courses(_joined_from_csv(spark, results_path, courses_path))


def word_count_to_text_job(spark: SparkSession, input_path: str, output_path: str,
                           delim: str = " ") -> DataFrame:
    """Count tokens of every file under ``input_path`` as written; save one part of (word,count) lines.

    Returns the counts that were saved.
    """
    counts = words.word_count(read_text_lines(spark, input_path, with_path=False), delim)
    write_counts_text(counts, output_path)
    return counts


def word_count_to_csv_job(spark: SparkSession, input_path: str, output_path: str,
                          delim: str = " ") -> DataFrame:
    """Count trimmed tokens of every file under ``input_path``; save one headerless CSV part."""
    counts = words.word_count_trimmed(read_text_lines(spark, input_path, with_path=False), delim)
    write_counts_csv(counts, output_path)
    return counts


def word_count_sql_to_csv_job(spark: SparkSession, input_path: str, output_path: str,
                              delim: str = " ", view: str = "lines") -> DataFrame:
    """Count tokens with SQL over a view of the lines (trailing empty tokens kept); save one CSV part."""
    counts = words.word_count_sql(read_text_lines(spark, input_path, with_path=False), delim, view)
    write_counts_csv(counts.withColumnRenamed("wc", "count"), output_path)
    return counts


def article_summary_job(records: DataFrame, output_path: str) -> None:
    """Save one row per article of a recorded edit feed as a Parquet table."""
    edit_reports.article_summary(edit_reports.article_events(records)).write.parquet(output_path)


def editor_groups_job(records: DataFrame, output_path: str, shared: int = 3, overlap: int = 30) -> None:
    """Save the groups of editors of a recorded edit feed who work on the same articles as a Parquet table.

    Editors are linked by ``shared`` common articles that are ``overlap`` percent of all that the two edited.
    """
    editor_groups(editor_articles(records), shared, overlap).write.parquet(output_path)


def student_transcript_job(spark: SparkSession, results_path: str, courses_path: str,
                           output_path: str, unusable_path: str) -> None:
    """Save every student's transcript, and the result lines that can't be used with the reason."""
    lines = exams.judge_result_lines(read_exam_results_csv(spark, results_path),
                                     courses := read_courses_csv(spark, courses_path))
    lines.where("reason IS NOT NULL").write.parquet(unusable_path)
    with in_small_parts(spark):
        exams.student_transcripts(lines.where("reason IS NULL"), courses).write.parquet(output_path)


def file_keywords_job(spark: SparkSession, input_path: str, stop_words: DataFrame, output_path: str,
                      per_file: int = 10) -> None:
    """Save the words that best set each file under ``input_path`` apart from the others."""
    words.file_keywords(read_text_lines(spark, input_path), stop_words, per_file).write.parquet(output_path)


def copied_passages_job(spark: SparkSession, input_path: str, output_path: str, length: int = 20) -> None:
    """Save the passages of ``length`` words or more that files under ``input_path`` share with an earlier file."""
    with many_files_by_task(spark):  # the texts are read here; what follows sorts more rows and keeps its smaller tasks
        passages = copied_passages(read_whole_files(spark, input_path), length)
    passages.write.parquet(output_path)
