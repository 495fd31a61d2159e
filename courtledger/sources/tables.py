"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder under ``data/``. It is committed when a numbered manifest under ``versions/``
lists it, so readers never see a partial write and older versions stay readable. Files are never deleted.
A table supports one writer at a time; a commit fails if another writer has already committed that version.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from courtledger.layout import UNIQUE_KEY
from courtledger.operators.columns import add_missing_columns
from courtledger.sources.storage import Location, literal_path

log = logging.getLogger(__name__)

_BATCH_PATH_PREFIX = "data/batch="


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as empty and eliminates from joins."""
    return add_missing_columns(spark.range(0).select(), schema).where(lit(False))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python values via Arrow, so it needs no Python worker and has a known size."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    Write methods accept table properties as keyword arguments and record them in the same commit as the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        """Open the table at ``path``. Until its first write it is empty, with the given schema."""
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version, self.schema = 0, schema
        self.folders: list[str] = []
        self.partition_by: list[str] = []
        self.properties: dict = {}
        if latest_manifest := Location(spark, f"{self.path}/versions").last_name(
            "*.json"
        ):
            self._enter(
                json.loads(
                    Location(
                        spark, f"{self.path}/versions/{latest_manifest}"
                    ).read_text()
                )
            )

    def exists(self) -> bool:
        return self.version > 0

    def column_names(self) -> list[str]:
        return self.schema.fieldNames()

    def read(self) -> DataFrame:
        return self._read(self.folders)

    def fetch(self, *columns: str) -> DataFrame:
        return self.read().select(*columns)

    def read_ids(self, min_id: int, max_id: int) -> DataFrame:
        return self.read().where(col("id").between(min_id, max_id))

    def extent(self) -> DataFrame:
        return self.read().agg(
            count("*").alias("stored"), F.max("id").alias("highest_id")
        )

    def paths(self, folders: Sequence[str] | None = None) -> list[str]:
        """Return the full paths of ``folders``, defaulting to all of the table's data folders."""
        selected_folders = self.folders if folders is None else folders
        return [
            f"{self.path}/{folder}" if folder.startswith(_BATCH_PATH_PREFIX) else folder
            for folder in selected_folders
        ]

    def create(self) -> None:
        """Commit an empty table with its schema if the table does not exist."""
        if not self.exists():
            self._commit([], self.schema, {})

    def adopt(self, *source_paths: str, **properties) -> None:
        """Create the table as a shallow clone of existing files, which are never rewritten or modified."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        self._commit(
            [Location(self.spark, path).url for path in source_paths],
            self.schema,
            properties,
        )

    def set_properties(self, **properties) -> None:
        self._commit(self.folders, self.schema, properties)

    def set_key(self, key_columns: Sequence[str], **properties) -> None:
        self.set_properties(**{UNIQUE_KEY: list(key_columns)}, **properties)

    def append(self, df: DataFrame, **properties) -> None:
        """Append rows, merging schemas. New columns read as null in existing rows."""
        self._commit(
            self.folders + self._write(df, self.partition_by),
            self._widened(df),
            properties,
        )

    def append_unseen(self, df: DataFrame) -> None:
        """Append only the rows that are not already in the table, so reruns are idempotent."""
        self.append(df.subtract(self.read()) if self.exists() else df)

    def alter_columns(
        self,
        drop_columns: Sequence[str],
        add_fields: Sequence[StructField],
        **properties,
    ) -> None:
        """Rewrite the table, removing ``drop_columns`` and adding ``add_fields`` as null columns."""
        self.replace(
            add_missing_columns(self.read().drop(*drop_columns), add_fields),
            **properties,
        )

    def replace(self, df: DataFrame, **properties) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._commit(self._write(df, self.partition_by), df.schema, properties)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        should_retain: Callable[[dict[str, str]], bool] = lambda _: False,
    ) -> None:
        """Write ``df`` partitioned by ``partition_by``, keeping only existing partitions that match ``should_retain``.

        The first column should be a unique key, as it is used to split large partitions.
        """
        retained_folders = [
            folder
            for folder in self.folders
            if should_retain(_partition_values(folder))
        ]
        self._commit(
            retained_folders + self._write(df, partition_by),
            df.schema,
            {},
            partition_by,
        )

    def delete_and_append(
        self, delete_keys: DataFrame, df: DataFrame, **properties
    ) -> None:
        """In one commit, delete the rows that match ``delete_keys`` on all its columns and append ``df``.

        Only folders that contain a deleted row are rewritten.
        """
        schema = self._widened(df)
        affected_folders = self._folders_holding(delete_keys)
        retained_rows = self._read(affected_folders).join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        new_folders = self._write(
            retained_rows.unionByName(df, allowMissingColumns=True), self.partition_by
        )
        self._commit(
            [folder for folder in self.folders if folder not in affected_folders]
            + new_folders,
            schema,
            properties,
        )

    def _folders_holding(self, keys: DataFrame) -> list[str]:
        if not self.folders:
            return []
        batch_folder = regexp_extract(
            "_metadata.file_path", f".*/({_BATCH_PATH_PREFIX}.*)/[^/]*$", 1
        )
        key_locations = self.read().select(*keys.columns, batch_folder.alias("_folder"))
        matched_rows = (
            key_locations.join(keys, keys.columns, "left_semi")
            .select("_folder")
            .distinct()
            .collect()
        )
        matched_folders = {unquote(row["_folder"]) for row in matched_rows}
        has_external_match = not matched_folders.issubset(self.folders)
        return [
            name
            for name in self.folders
            if (
                name in matched_folders
                if name.startswith(_BATCH_PATH_PREFIX)
                else has_external_match
            )
        ]

    def _widened(self, df: DataFrame) -> StructType:
        fields_by_name = {field.name: field for field in self.schema or []}
        for field in df.schema:
            if (
                fields_by_name.setdefault(field.name, field).dataType.simpleString()
                != field.dataType.simpleString()
            ):
                raise TypeError(
                    f"Column {field.name} of {self.path} is not {field.dataType.simpleString()}"
                )
        return StructType(list(fields_by_name.values()))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if not folders:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.parquet(*map(literal_path, self.paths(folders)))
        return df.select(*self.schema.fieldNames()) if self.partition_by else df

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> list[str]:
        """Write ``df`` as an uncommitted batch, not yet visible to readers, and return the new folders."""
        batch_folder = f"{_BATCH_PATH_PREFIX}b{uuid.uuid4().hex}"
        output_path = f"{self.path}/{batch_folder}"
        # Range partitioning keeps the file count per partition low and splits skewed partitions.
        output_df = (
            df.repartitionByRange(*partition_by, df.columns[0]) if partition_by else df
        )
        output_df.write.parquet(output_path, partitionBy=list(partition_by))
        if not partition_by:
            return [batch_folder]
        files = (
            self.spark.read.schema(df.schema)
            .parquet(literal_path(output_path))
            .inputFiles()
        )
        return sorted(
            {
                batch_folder
                + unquote(file).partition(batch_folder)[2].rpartition("/")[0]
                for file in files
            }
        )

    def _commit(
        self,
        folders: list[str],
        schema: StructType,
        properties: dict,
        partition_by: Sequence[str] | None = None,
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "folders": folders,
            "partition_by": (
                self.partition_by if partition_by is None else list(partition_by)
            ),
            "schema": schema.toNullable().jsonValue(),
            "properties": {**self.properties, **properties},
        }
        manifest_file = Location(
            self.spark, f"{self.path}/versions/{manifest['version']:010d}.json"
        )
        manifest_file.publish(json.dumps(manifest, indent=1).encode())
        self._enter(manifest)
        log.info("Committed version %d of %s", self.version, self.path)

    def _enter(self, manifest: dict) -> None:
        self.version, self.folders = manifest["version"], manifest["folders"]
        self.partition_by, self.properties = (
            manifest["partition_by"],
            manifest["properties"],
        )
        self.schema = StructType.fromJson(manifest["schema"])


def _partition_values(folder: str) -> dict[str, str]:
    return dict(
        unquote(part).split("=", 1) for part in folder.split("/") if "=" in part
    )
