"""Parse CSV text into records and cells with Spark's regular expression functions.

``spark.read.csv`` applies one header to all files by position, does not number records, cannot distinguish an empty
last cell from a missing one, and rewrites line endings inside quotes. All four limitations affect the feed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack growth, regardless of cell length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+'
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?|"|\r(?!\n|\z))++'
)
_QUOTED_CELL_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_CLOSED_LINE_PATTERN = (
    rf'^(?:[^"]++|(?<![^,])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,])")*+\z'
)
_BYTE_ORDER_MARK = "\ufeff"


def records(file_text: Column) -> Column:
    """Split a file into records, header first, dropping blank lines, line endings and the byte order mark."""
    text = when(
        file_text.startswith(_BYTE_ORDER_MARK), substr(file_text, lit(2))
    ).otherwise(file_text)
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def cells(record: Column) -> Column:
    """Split a record into untrimmed cell values. A cell is treated as quoted only if it starts with a quote."""
    return when(
        record.contains('"'), transform(_split_raw_cells(record), _unquote_cell)
    ).otherwise(split(record, ","))


def cell_count(record: Column) -> Column:
    """Count the cells in a record."""
    return size(
        when(record.contains('"'), _split_raw_cells(record)).otherwise(
            split(record, ",")
        )
    )


def leaves_quote_open(line: Column, inside_quotes: bool) -> Column:
    """Check whether a physical line ends inside a quoted cell, given whether it started inside one."""
    text = concat(lit('"'), line) if inside_quotes else line
    return when(line.contains('"'), ~text.rlike(_CLOSED_LINE_PATTERN)).otherwise(
        inside_quotes
    )


def _split_raw_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1)


def _unquote_cell(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    trailing = regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    has_only_outer_quotes = locate('"', cell, 2) == length(cell)
    return (
        when(~cell.startswith('"'), cell)
        .when(has_only_outer_quotes, substr(cell, lit(2), length(cell) - 2))
        .otherwise(concat(unescaped, trailing))
    )
