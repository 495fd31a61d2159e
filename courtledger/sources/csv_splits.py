"""Reassemble CSV records from files read in parallel splits, where quoted fields may contain line breaks.

A split may start inside or outside quotes, so both cases are evaluated. One summary row per split is then
used to resolve its actual starting quote state and the number of preceding records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    struct,
    when,
)

from courtledger.functions.csv_text import leaves_quote_open
from courtledger.operators.lineage import stage

UNCLOSED_QUOTE_MESSAGE = "Record %d of %s opens a quote that is never closed"
# A multiline record is assembled in one task. Above this size, assume an unmatched quote has merged several records.
MAX_RECORD_BYTES = 64 << 20


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble physical lines (``file_path``, ``split``, ``line_no``, ``line``) into numbered records.

    Returns ``file_path``, ``record_no`` (0 for the header) and ``record``. Raises ``ValueError`` for a quote that
    stays open to the end of its file or for more than ``MAX_RECORD_BYTES``.
    """
    split_window = Window.partitionBy("file_path", "split").orderBy("line_no")
    line = col("line")
    transitions = {
        "open_if_out": leaves_quote_open(line, False),
        "open_if_in": leaves_quote_open(line, True),
    }
    line_states = _propagate_quote_state(
        lines.withColumns({**transitions, "blank": line.isin("", "\r")}), split_window
    )

    is_continuation = _select_by_quote_state("entered_if_out", "entered_if_in")
    record_no = (
        col("records_before")
        + count_if(~is_continuation & ~col("blank")).over(split_window)
        - 1
    )
    fragments = stage(
        line_states.join(_split_start_states(line_states), ["file_path", "split"])
        .withColumn("record_no", record_no)
        .filter(is_continuation | ~col("blank"))
        .withColumn("closes", ~_select_by_quote_state("open_if_out", "open_if_in"))
        .withColumn("whole", ~is_continuation & col("closes"))
        .select("file_path", "record_no", "whole", "closes", "split", "line_no", "line")
    )
    _require_closed_quotes(fragments.filter(~col("whole")))

    sorted_lines = array_sort(collect_list(struct("split", "line_no", "line")))
    multiline_records = (
        fragments.filter(~col("whole"))
        .groupBy("file_path", "record_no")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
    )
    records = (
        fragments.filter("whole")
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
    return records.select(
        "file_path", "record_no", regexp_replace("line", r"\r\z", "").alias("record")
    )


def _require_closed_quotes(fragments: DataFrame) -> None:
    malformed_record = (
        fragments.groupBy("record_no", "file_path")
        .agg(
            bool_or("closes").alias("closed"),
            F.sum(octet_length("line") + 1).alias("size"),
        )
        .filter(~col("closed") | (col("size") > MAX_RECORD_BYTES))
        .first()
    )
    if malformed_record:
        raise ValueError(
            UNCLOSED_QUOTE_MESSAGE % malformed_record[:2]
            + f" within {MAX_RECORD_BYTES} bytes" * malformed_record.closed
        )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively over a window.

    On input, ``open_if_out`` and ``open_if_in`` indicate whether a row ends inside quotes given that it starts
    outside or inside them. On output, they are conditioned on the starting state of the window's first row instead,
    and ``entered_if_out`` and ``entered_if_in`` give the corresponding state at the start of each row. A row
    preserves, toggles or resets the state, so the current state is the last reset value with later toggles applied.
    """
    open_if_out = col("open_if_out")
    open_if_in = col("open_if_in")
    toggle_parity = col("flipped")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    last_reset = last(
        when(open_if_out == open_if_in, open_if_out != toggle_parity), ignorenulls=True
    ).over(running_window)
    initial_states = {"out": False, "in": True}
    return (
        transitions.withColumn(
            "flipped",
            count_if(open_if_out & ~open_if_in).over(running_window).bitwiseAND(1) == 1,
        )
        .withColumn("forced", last_reset)
        .withColumns(
            {
                f"open_if_{suffix}": coalesce("forced", lit(state)) != toggle_parity
                for suffix, state in initial_states.items()
            }
        )
        .withColumns(
            {
                f"entered_if_{suffix}": lag(f"open_if_{suffix}", 1, state).over(window)
                for suffix, state in initial_states.items()
            }
        )
    )


def _split_start_states(line_states: DataFrame) -> DataFrame:
    """Return each split's starting quote state (``starts_inside``) and the number of records that begin before it."""
    file_window = Window.partitionBy("file_path").orderBy("split")
    split_summaries = line_states.groupBy("file_path", "split").agg(
        max_by("open_if_out", "line_no").alias("open_if_out"),
        max_by("open_if_in", "line_no").alias("open_if_in"),
        count_if(~col("entered_if_out") & ~col("blank")).alias("records_if_out"),
        count_if(~col("entered_if_in") & ~col("blank")).alias("records_if_in"),
    )
    record_count = _select_by_quote_state("records_if_out", "records_if_in")
    return (
        _propagate_quote_state(split_summaries, file_window)
        .withColumnRenamed("entered_if_out", "starts_inside")
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select("file_path", "split", "starts_inside", "records_before")
    )


def _select_by_quote_state(outside_column: str, inside_column: str) -> Column:
    return when(col("starts_inside"), col(inside_column)).otherwise(col(outside_column))
