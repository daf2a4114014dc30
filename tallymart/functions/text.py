"""Unicode-aware trimming and blank checks; Spark's ``trim`` only strips ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(column: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(column) if isinstance(column, str) else column


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


def _ends_with_visible_ascii(text: Column) -> Column:
    return F.substring(text.cast("binary"), -1, 1).between(b"!", b"~")


def trimmed(column: Column | str) -> Column:
    """Strip leading and trailing whitespace.

    Trimming by a character set is several times slower than comparing two bytes, so a fast path
    skips it for text that starts and ends with visible ASCII, which covers nearly all values.
    """
    text = as_column(column)
    can_skip_trim = _starts_with_visible_ascii(text) & _ends_with_visible_ascii(text)
    return F.when(can_skip_trim, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def normalized(column: Column | str) -> Column:
    """Trim whitespace and convert to lowercase."""
    return F.lower(trimmed(column))


def is_blank(column: Column | str) -> Column:
    """Return true for empty or whitespace-only strings, and null for null input."""
    text = as_column(column)
    return ~_starts_with_visible_ascii(text) & (F.btrim(text, F.lit(WHITESPACE)) == "")


def is_empty(column: Column | str) -> Column:
    """Return true for null or blank strings; the result is never null."""
    return F.isnull(column) | is_blank(column)


def shape(column: Column | str) -> Column:
    """Return a string's format mask: ASCII digits become ``9`` and ASCII letters ``a``."""
    return F.regexp_replace(F.regexp_replace(column, "[A-Za-z]", "a"), "[0-9]", "9")
