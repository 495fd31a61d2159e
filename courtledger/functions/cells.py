"""Parse text cells into typed values. Invalid input becomes null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnan, regexp_replace, when

# Strings treated as null in source files. These are the defaults of the pandas CSV reader.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# First and last full days in the nanosecond timestamp range. Dates outside this range are placeholders.
EARLIEST_DAY, LATEST_DAY = "16770922", "22620411"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3])(?::?[0-5][0-9](?::?[0-5][0-9](?:[.,][0-9]+)?)?)?(?: ?[AaPp][Mm])?"
_TIMEZONE_PATTERN = r"(?: ?(?:Z|UTC|GMT))?(?: ?[+-][0-9]{2}(?::?[0-9]{2})?)?"
_DATE_PATTERN = rf"^ *(?:([0-9]{{8}})|([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})(?:[ T]{_TIME_PATTERN}{_TIMEZONE_PATTERN})?) *\z"


def _to_column(cell: Column | str) -> Column:
    return col(cell) if isinstance(cell, str) else cell


def null_if_marker_sql(cell: str) -> str:
    """Build a SQL expression that replaces missing-value markers in ``cell`` with null.

    Returns a SQL string so that a wide table can be cleaned in a single ``selectExpr`` call.
    """
    return f"if({cell} IN ({_MARKER_LIST}), NULL, {cell})"


def null_if_nan(cell: Column | str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return when(~isnan(cell), _to_column(cell))


def integer(cell: Column | str) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, ignoring surrounding spaces."""
    text = _to_column(cell)
    return when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def whole_number(cell: Column | str) -> Column:
    """Parse a non-negative 32-bit integer and cast it to long to avoid overflow when adding values."""
    text = _to_column(cell)
    return when(text.rlike(r"^ *(?:\+?[0-9]+|-0+) *\z"), text.try_cast("int")).cast(
        "long"
    )


def positive_integer(cell: Column | str) -> Column:
    """Parse a strictly positive integer."""
    text = _to_column(cell)
    return when(text.rlike(r"^ *\+?0*[1-9][0-9]* *\z"), text.try_cast("int"))


def decimal_number(cell: Column | str) -> Column:
    """Parse a double from ASCII digits with an optional fractional part."""
    text = _to_column(cell)
    return when(text.rlike(r"^[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def compact_date(cell: Column | str) -> Column:
    """Parse a date from an eight-digit string or number in YYYYMMDD format."""
    text = _to_column(cell).cast("string")
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    is_in_range = text.rlike(r"^[0-9]{8}\z") & text.between(EARLIEST_DAY, LATEST_DAY)
    return when(is_in_range, iso_date.try_cast("date"))


def written_date(cell: Column | str) -> Column:
    """The day of a timestamp, or of text such as ``20230102``, ``2023-01-02`` or ``2023-01-02T10:30``."""
    return compact_date(
        regexp_replace(_to_column(cell).cast("string"), _DATE_PATTERN, "$1$2$3$4")
    )
