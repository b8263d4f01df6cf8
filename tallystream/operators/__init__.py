"""DataFrame-to-DataFrame operators for word counts, exam reports, edit sums and time windows."""

from tallystream.operators.edits import (
    decode_messages,
    edit_bytes_by,
    edit_bytes_by_title,
    edit_bytes_by_user,
    encode_json_events,
    filter_article_edits,
    order_edits_by_magnitude,
    parse_edit_events,
    with_event_time,
)
from tallystream.operators.exams import (
    failed_student_courses,
    join_results_courses,
    parse_exam_dates,
    pass_percentage,
    passing_student_exams,
    student_pass_flags,
    student_totals,
    with_percentage,
)
from tallystream.operators.ordering import lookup_by_key, sort_by_key
from tallystream.operators.windows import (
    finalized_word_counts,
    sliding_word_counts,
    sliding_word_counts_with_zeros,
    tumbling_word_counts,
)
from tallystream.operators.words import (
    count_tokens,
    lines_from_texts,
    normalize_tokens,
    remove_stop_words,
    tokenize,
    tokenize_keep_trailing,
    trim_tokens,
    word_count,
    word_count_normalized,
    word_count_sql,
    word_count_trimmed,
)

__all__ = [
    "decode_messages", "edit_bytes_by", "edit_bytes_by_title", "edit_bytes_by_user",
    "encode_json_events", "filter_article_edits", "order_edits_by_magnitude",
    "parse_edit_events", "with_event_time",
    "failed_student_courses", "join_results_courses", "parse_exam_dates", "pass_percentage",
    "passing_student_exams", "student_pass_flags", "student_totals", "with_percentage",
    "lookup_by_key", "sort_by_key",
    "finalized_word_counts", "sliding_word_counts", "sliding_word_counts_with_zeros",
    "tumbling_word_counts",
    "count_tokens", "lines_from_texts", "normalize_tokens", "remove_stop_words", "tokenize",
    "tokenize_keep_trailing", "trim_tokens", "word_count", "word_count_normalized",
    "word_count_sql", "word_count_trimmed",
]
