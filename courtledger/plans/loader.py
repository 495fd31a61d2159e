"""The insert-only loader shared by all three tables.

It skips rows missing a required value, keeps the first remaining row for each new key, and assigns sequential
ids after the highest existing id. Existing rows are never updated, and reloading the same input is idempotent.
A single invalid integer in a row to be inserted rejects the whole load.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from courtledger.functions.cells import compact_date, integer, written_date
from courtledger.layout import DATE, INT, ORDER, TEXT, UNIQUE_KEY, TableSpec
from courtledger.operators.columns import (
    all_not_null,
    nullify_nans,
    add_missing_columns,
    require_columns,
    union_all,
)
from courtledger.operators.dedup import distinct_in_order
from courtledger.operators.joins import left_join_stored
from courtledger.operators.lineage import materialize
from courtledger.operators.ordering import with_global_row_number
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import Table

log = logging.getLogger(__name__)

_BAD_ROW_SAMPLE_SIZE = 5
_DATE_PARSERS = {"tourney_date": compact_date, "tourney_start_date": written_date}


@dataclass(frozen=True)
class LoadReport:
    """Summary of one load. Inserted rows have an id greater than ``highest_id_before``.

    For a rejected load, ``first_bad_rows`` holds a sample of the bad rows and the table at ``rejections`` has them all.
    """

    table_name: str
    offered: int
    inserted: int
    rows_after: int
    highest_id_before: int
    bad_rows: int = 0
    first_bad_rows: tuple[dict, ...] = ()
    rejections: str | None = None

    @property
    def ignored(self) -> int:
        return self.offered - self.inserted

    @property
    def rejected(self) -> bool:
        return self.bad_rows > 0

    def __str__(self) -> str:
        counts = f"{self.table_name}: {self.offered} offered, {self.inserted} inserted, {self.ignored} ignored"
        if not self.rejected:
            return counts
        reason = f"{self.bad_rows} rows with a bad integer, listed in {self.rejections}"
        return f"{counts}; rejected for {reason}, first {list(self.first_bad_rows)}"


@dataclass(frozen=True)
class PreparedLoad:
    """A validated load that has not been committed yet.

    ``keys`` has one row per source key: its first valid row, plus the ``is_new`` and ``is_bad`` flags.
    """

    table: Table
    report: LoadReport
    keys: DataFrame
    new_rows: DataFrame | None

    def bad_rows(self) -> DataFrame:
        """Return the rows that cause the load to be rejected, with their source values."""
        return self.keys.filter("is_bad").drop("is_new", "is_bad", "offered")

    def commit(self, rejections: VersionedTable | None = None) -> LoadReport:
        """Create the table if it does not exist and append any new rows.

        If the load is rejected, its bad rows are appended to ``rejections``, which defaults to a scratch table.
        """
        report = self.report
        spark = self.keys.sparkSession
        if report.rejected:
            rejections = rejections or VersionedTable(
                spark, scratch_folder(spark, f"rejected_{report.table_name}")
            )
            rejections.append_unseen(self.bad_rows())
            report = replace(report, rejections=rejections.path)
        if self.new_rows is None:
            self.table.create()
        else:
            self.table.append(self.new_rows)
        log.log(logging.ERROR if report.rejected else logging.INFO, "%s", report)
        return report


def load(
    offered: DataFrame,
    table: Table,
    spec: TableSpec,
    order_col: str = ORDER,
    partition_cols: Sequence[str] = (),
) -> LoadReport:
    """Atomically insert one row for each key in ``offered`` that is not already in the table.

    ``order_col`` must have no ties or nulls. If the default ordering column is absent, input order is used.
    ``partition_cols`` must be functionally dependent on any fully non-null key. Input that is already partitioned
    by a subset of them is grouped by key without another shuffle.
    """
    return prepare_load(offered, table, spec, order_col, partition_cols).commit()


def prepare_load(
    offered: DataFrame,
    table: Table,
    spec: TableSpec,
    order_col: str = ORDER,
    partition_cols: Sequence[str] = (),
) -> PreparedLoad:
    """Compute and validate the rows that ``load`` would insert."""
    if unique_key := table.properties.get(UNIQUE_KEY):
        partition_cols = partition_cols if set(spec.key) <= set(unique_key) else ()
        spec = replace(spec, key=tuple(unique_key), not_null=tuple(spec.required))
    if order_col == ORDER and ORDER not in offered.columns:
        # Checkpoint first so that the generated ids are deterministic across task retries.
        offered = materialize(offered).withColumn(ORDER, monotonically_increasing_id())
    group_cols = [
        name
        for name in partition_cols
        if name in offered.columns and name not in spec.key
    ]
    extra_cols = [name for name in group_cols if name not in spec.attributes]
    df = conform_to_schema(offered, spec, order_col, extra_cols)
    df = (
        distinct_in_order(df, [*spec.attributes, *extra_cols], order_col)
        if spec.distinct_offers
        else df
    )
    deduped_df = first_valid_rows(df, spec, order_col, group_cols).drop(*extra_cols)
    existing_keys = table.fetch(*spec.key).withColumn("_stored", lit(True))
    is_new = col(order_col).isNotNull() & col("_stored").isNull()
    key_status_df = materialize(
        left_join_stored(deduped_df, existing_keys, spec.key)
        .withColumns(
            {"is_new": is_new, "is_bad": is_new & has_bad_integer(deduped_df, spec)}
        )
        .drop("_stored")
    )

    totals = _collect_summaries(
        key_status_df.agg(
            F.sum("offered").alias("offered"),
            count_if("is_new").alias("new"),
            count_if("is_bad").alias("bad"),
        ),
        table.extent(),
    )
    insert_count = 0 if totals["bad"] else totals["new"]
    report = LoadReport(
        table_name=spec.name,
        offered=totals["offered"],
        inserted=insert_count,
        rows_after=totals["stored"] + insert_count,
        highest_id_before=totals["highest_id"],
        bad_rows=totals["bad"],
        first_bad_rows=(
            _first_bad_rows(key_status_df, spec, order_col) if totals["bad"] else ()
        ),
    )
    if not insert_count:
        return PreparedLoad(table, report, key_status_df, None)
    new_rows = typed(
        key_status_df.filter("is_new").select(*spec.attributes, order_col), spec
    )
    numbered_df = with_global_row_number(
        new_rows, [order_col], "id", after=totals["highest_id"]
    )
    return PreparedLoad(table, report, key_status_df, numbered_df.select(*spec.columns))


def conform_to_schema(
    offered: DataFrame, spec: TableSpec, order_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the table's columns, ``extra_cols`` and ``order_col``, adding missing table columns and nulling NaNs.

    Integer and date conversion is deferred until the rows to insert are known.
    """
    require_columns(offered.columns, [order_col], f"the offered {spec.name}")
    fields = [spec.schema[name] for name in spec.attributes]
    columns = [
        (
            col(field.name)
            if field.dataType in (INT, DATE)
            else col(field.name).cast(field.dataType)
        )
        for field in fields
    ]
    return nullify_nans(add_missing_columns(offered, fields)).select(
        *columns, *extra_cols, order_col
    )


def first_valid_rows(
    df: DataFrame, spec: TableSpec, order_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row with all required values, or nulls if there is none.

    The ``offered`` column holds each key's source row count. A key containing nulls gets one row per combination
    of ``partition_cols`` values, and those values are preserved.
    """
    non_key_cols = [name for name in df.columns if name not in spec.key]
    payload = struct(*(name for name in non_key_cols if name not in partition_cols))
    first_valid = min_by(payload, when(all_not_null(spec.required), col(order_col)))
    agg_df = df.groupBy(*spec.key, *partition_cols).agg(
        count("*").alias("offered"), first_valid.alias("_first")
    )
    return agg_df.select(
        *spec.key,
        *(
            name if name in partition_cols else f"_first.{name}"
            for name in non_key_cols
        ),
        "offered",
    )


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the integer and date columns of conformed rows. Unparseable values become null."""
    date_cols = [field.name for field in spec.schema if field.dataType == DATE]
    parsed_dates = {
        name: _DATE_PARSERS[name](name)
        for name in date_cols
        if df.schema[name].dataType != DATE
    }
    return df.withColumns({**_parse_integer_columns(df, spec), **parsed_dates})


def has_bad_integer(df: DataFrame, spec: TableSpec) -> Column:
    """Check whether a conformed row has a non-null, unparseable value in any integer column."""
    is_invalid = lit(False)
    for name, parsed in _parse_integer_columns(df, spec).items():
        is_invalid |= col(name).isNotNull() & parsed.isNull()
    return is_invalid


def _parse_integer_columns(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a parse expression per integer column. Strings must be valid integers; numeric values are truncated."""
    int_cols = [field.name for field in spec.schema if field.dataType == INT]
    return {
        name: (
            integer(name)
            if df.schema[name].dataType == TEXT
            else col(name).try_cast("int")
        )
        for name in int_cols
    }


def _first_bad_rows(
    key_status_df: DataFrame, spec: TableSpec, order_col: str
) -> tuple[dict, ...]:
    sample_rows = (
        key_status_df.filter("is_bad")
        .orderBy(order_col)
        .select(*spec.attributes)
        .take(_BAD_ROW_SAMPLE_SIZE)
    )
    return tuple(row.asDict() for row in sample_rows)


def _collect_summaries(*summaries: DataFrame) -> dict[str, int]:
    """Collect several single-row summaries in one Spark action. Nulls become 0."""
    rows = union_all(summaries).collect()
    return {name: sum(row[name] or 0 for row in rows) for name in rows[0].asDict()}
