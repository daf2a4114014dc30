"""Validate and parse the lines of an uploaded CSV file.

Each line is validated against the expected format before it reaches Spark's CSV parser, which
would otherwise silently repair malformed quoting instead of reporting it.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.tables import RECORD_FIELDS

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"^({_FIELD_PATTERN}),({_FIELD_PATTERN}),({_FIELD_PATTERN})\z"
_SHORT_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?\z"
_WELL_QUOTED_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_CSV_SCHEMA = ", ".join(f"{field} string" for field in RECORD_FIELDS)
_CSV_OPTIONS = {"escape": '"'}
# The parser interprets these as an escape, a byte order mark and end of input. The last one
# also corrupts the next line parsed by the same task.
_CSV_UNSAFE_CHARACTERS = ("\0", _BYTE_ORDER_MARK, "\uffff")


def is_good_line(line: Column) -> Column:
    """Check that a line has exactly three fields, each either quote-free or fully quoted."""
    return line.rlike(_VALID_LINE_PATTERN)


def get_line_error(line: Column) -> Column:
    """Return the error code for a malformed line, or null for a valid one."""
    return (
        F.when(is_good_line(line), None)
        .when(line.rlike(_SHORT_LINE_PATTERN), "too_few_fields")
        .when(line.rlike(_WELL_QUOTED_LINE_PATTERN), "too_many_fields")
        .otherwise("bad_quoting")
    )


def parse_line(valid_line: Column) -> Column:
    """Parse a valid line into a struct of three raw string fields; empty fields become null."""
    has_unsafe_chars = reduce(
        or_, (valid_line.contains(char) for char in _CSV_UNSAFE_CHARACTERS)
    )
    parsed = F.from_csv(valid_line, _CSV_SCHEMA, _CSV_OPTIONS)
    return F.when(has_unsafe_chars, _extract_fields_with_regex(valid_line)).otherwise(
        parsed
    )


def _extract_fields_with_regex(valid_line: Column) -> Column:
    def extract(group: int) -> Column:
        unquoted = F.regexp_replace(
            F.regexp_extract(valid_line, _VALID_LINE_PATTERN, group), r'^"|"\z', ""
        )
        return F.nullif(F.regexp_replace(unquoted, '""', '"'), F.lit(""))

    return F.struct(
        *(extract(group).alias(name) for group, name in enumerate(RECORD_FIELDS, 1))
    )


def split_lines(content: Column) -> Column:
    """Split a file's content into non-empty lines, matching how inbox files are read."""
    text = F.regexp_replace(content, f"^{_BYTE_ORDER_MARK}", "")
    return F.regexp_extract_all(text, F.lit(r"[^\r\n]+"), 0)
