"""Column expressions for lookup keys and label text.

Every expression here is a built-in Spark function, so it runs inside whole-stage
codegen on the executors and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# The 29 code points that Python's str.strip() and str.split() treat as whitespace:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. Keys and label word counts use exactly this set.
# U+200B (zero-width space) is deliberately not in it.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class body, for splitting and counting words.
WHITESPACE_CLASS = (
    "\\x{0009}-\\x{000D}\\x{001C}-\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
# Printable ASCII is named first, though the rest includes it: most characters then match at once.
WORD_PATTERN = f"[!-~[^{WHITESPACE_CLASS}]]+"

# Separator that joins two items in one value; each piece gets its own label.
ITEM_SEPARATOR = " dan "


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip the whitespace set from both ends, like Python's str.strip()."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def text_key(c: Column | str, data_type: DataType | None = None) -> Column:
    """Lookup key of a value: stripped text, null when null, non-text or blank.

    Case and inner spacing are kept. ``data_type`` is the column's type; a
    non-string column yields null keys, so it never reaches the model.
    """
    if data_type is not None and not isinstance(data_type, StringType):
        return F.lit(None).cast("string")
    stripped = strip_ws(c)
    return F.when(stripped != "", stripped)


def word_count(c: Column | str) -> Column:
    """Number of whitespace-separated words, like len(str.split())."""
    return F.regexp_count(col_of(c), F.lit(WORD_PATTERN))


def has_more_words(c: Column | str, limit: int) -> Column:
    """Whether a text has more than ``limit`` words; reads no further than that and keeps none of them."""
    word, gap = f"{WORD_PATTERN}+", f"[{WHITESPACE_CLASS}]"
    return F.rlike(col_of(c), F.lit(f"\\A{gap}*+(?:{word}{gap}++){{{limit}}}[^{WHITESPACE_CLASS}]"))


def json_string(c: Column | str) -> Column:
    """One text value encoded as a JSON string literal (quotes included)."""
    encoded = F.to_json(F.array(col_of(c)))
    return encoded.substr(F.lit(2), F.length(encoded) - F.lit(2))


def label_text(labels: Column | str) -> Column:
    """Delivery form of a label list: JSON strings joined by ', ' inside brackets.

    ``["Jasa Survei", "Jasa Pemetaan"]``; order, blanks and repeats kept,
    non-ASCII unescaped, ``[]`` for a null or empty list.
    """
    items = F.transform(col_of(labels), lambda x: json_string(x))
    return F.coalesce(F.concat(F.lit("["), F.array_join(items, ", ", "null"), F.lit("]")), F.lit("[]"))


def stand_in_labels(key: Column | str) -> Column:
    """Labels of the deterministic stand-in labeller, as a column expression.

    Split the key on ' dan '; each piece gives its last run of non-whitespace
    characters, upper-cased ('' if none). Used to check labelled output
    without calling a model; the labeller itself runs the same rule in Python.
    """
    pieces = F.split(col_of(key), ITEM_SEPARATOR, -1)

    def last_word(piece: Column) -> Column:
        return F.upper(F.regexp_extract(piece, f"({WORD_PATTERN})[{WHITESPACE_CLASS}]*$", 1))

    return F.transform(pieces, last_word)
