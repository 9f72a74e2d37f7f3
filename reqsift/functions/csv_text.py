"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV reader cannot use per-file headers, detect truncated files or number the records
in a file. Uploads need all three, so they are parsed with regular expressions instead.
A quote is special only at the start of a cell, and backslashes are always literal. All
quantifiers are possessive, which keeps matching linear regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)

# Tokens parsed as null when they match an entire cell.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"[^,\r\n]*+"
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_UNCLOSED_CELL = rf'"{_QUOTED_CONTENT}\z'
_CELL = rf"(?:{_CLOSED_CELL}|{_UNCLOSED_CELL})"
_OPENING_QUOTE = r'(?<![^,\r\n])"'
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?|")++'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by ``split_records``, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def is_well_formed(text: Column, max_cells: Column) -> Column:
    """Check that every quoted cell is closed and no record has more than ``max_cells`` cells."""
    pattern = rf"\A(?:{_CLOSED_CELL}(?:,{_CLOSED_CELL}){{0,%d}}+(?:[\r\n]|\z))*+\z"
    return regexp_like(text, format_string(pattern, max_cells - 1))


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quoted_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), quoted_cells).otherwise(split(record, ","))


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a cell boundary ends in an unterminated quoted cell."""
    return text.rlike(rf"\A(?:{_CLOSED_CELL}[,\r\n])*+{_UNCLOSED_CELL}")


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell, preserving any text after the closing quote."""
    content, suffix = (
        regexp_extract(cell, rf'(?s)\A"({_QUOTED_CONTENT})"(.*)', n) for n in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def parse_cell(cell: Column) -> Column:
    """Return the unquoted cell value, or null if it is a missing-value token."""
    null_tokens = [
        *MISSING_VALUE_TOKENS,
        *(f'"{token}"' for token in MISSING_VALUE_TOKENS),
    ]
    return when(~cell.isin(null_tokens), unquote(cell))
