"""Column expressions for splitting text into lines and tokens.

All of them are built-in Spark SQL expressions, so they run inside the JVM
and are usable on batch and streaming DataFrames alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: carriage return plus line feed, a lone carriage return, or
# a line feed, the same set a text file reader recognises.
LINE_BREAK = "\r\n|\r|\n"

# A byte-order mark at the very start of a file's text.
BYTE_ORDER_MARK = "\ufeff"

# Every character from U+0000 to U+0020: control characters and the space.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Single whitespace characters that split words for normalized counts:
# space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(content: Column | str) -> Column:
    """Array of the lines of a whole text held in one value.

    A leading byte-order mark is dropped, a final line terminator starts no
    extra line, and an empty text has no lines at all.  Blank lines stay.
    """
    body = F.regexp_replace(_col(content), "^" + BYTE_ORDER_MARK, "")
    without_last_break = F.regexp_replace(body, f"(?:{LINE_BREAK})\\z", "")
    return (F.when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(without_last_break, LINE_BREAK, -1)))


def split_keep_trailing(line: Column | str, delim: str = " ") -> Column:
    """Split at every match of the regular expression ``delim``, keeping every piece.

    An empty line gives one empty piece; a null line gives null.
    """
    return F.split(_col(line), delim, -1)


# A delimiter pattern that always matches exactly one character: one literal
# character, one escaped character, or one bracketed character class.
_ONE_CHARACTER = re.compile(r"^(?:[^\\.\[\]()*+?{}|^$]|\\.|\[(?:[^\]\\]|\\.)+\])$")


def matches_one_character(delim: str) -> bool:
    """True when the regular expression ``delim`` can only match a single character."""
    return bool(_ONE_CHARACTER.match(delim)) and delim not in ("\\b", "\\B", "\\A", "\\z", "\\Z", "\\G")


def split_drop_trailing(line: Column | str, delim: str = " ") -> Column:
    """Split at every match of ``delim``; with more than one piece, drop trailing empty pieces.

    This is the classic JVM string-split rule: an empty line gives one empty
    token, a line made only of delimiters gives none, and leading or inner
    empty pieces stay.  For a delimiter that matches one character at a time,
    the trailing run of delimiters is cut off before splitting, which yields
    the same pieces with plain string expressions; other patterns locate the
    last non-empty piece after splitting.
    """
    text = _col(line)
    if matches_one_character(delim):
        body = F.regexp_replace(text, f"(?:{delim})+\\z", "")
        return (F.when((body == "") & (text != ""), F.array().cast("array<string>"))
                .otherwise(F.split(body, delim, -1)))
    parts = split_keep_trailing(text, delim)
    n = F.size(parts)
    # 1-based position, counted from the end, of the last non-empty piece; 0 if none.
    from_end = F.array_position(F.reverse(F.transform(parts, lambda p: p != "")), True)
    keep = (F.when(n <= 1, n)
            .when(from_end == 0, F.lit(0))
            .otherwise(n - from_end + 1)).cast("int")
    return F.slice(parts, 1, keep)


def trim_control(token: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 from both ends; inner text is kept."""
    return F.trim(_col(token), F.lit(CONTROL_AND_SPACE))


def lower_root(text: Column | str) -> Column:
    """Lower-case by full Unicode rules of the root locale.

    Context-dependent mappings apply: a word-final capital sigma becomes a
    final sigma, and a dotted capital I becomes i followed by a combining dot.
    The result compares byte-wise again, so strings that differ only in
    Unicode normal form stay distinct.
    """
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


# One leading comma, then one leading period; then one trailing comma, then
# one trailing period.  The lazy middle group keeps everything else.
_EDGE_PUNCTUATION = r"(?s)^,?\.?(.*?)\.?,?\z"


def strip_edge_punctuation(token: Column | str) -> Column:
    """Remove, in this order, one leading comma, one leading period, one trailing comma and one trailing period."""
    return F.regexp_extract(_col(token), _EDGE_PUNCTUATION, 1)


def normalize_token(token: Column | str) -> Column:
    """Edge punctuation stripped, then lower-cased."""
    return lower_root(strip_edge_punctuation(token))
