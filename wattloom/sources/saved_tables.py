"""Versioned Parquet tables that support full or partition overwrites without deleting or moving earlier runs' files.

Spark writes and commits the rows to a new version directory, and an external table in the Spark catalog is then
pointed at it, either for the whole table or only for the partitions that were written. Wherever a run fails,
``spark.table(name)`` therefore returns the complete old data, returns the complete new data, or raises an error. A
stale or session-scoped catalog is synchronized the next time the table is opened.

While the table has a single version, its path can also be read as a plain Parquet directory. Once there is a second
version, such reads fail.
"""

import hashlib
import re
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from wattloom.functions.sql import is_in, literal, quote
from wattloom.operators.columns import with_columns
from wattloom.sources.files import Folder
from wattloom.sources.versions import Version, VersionStore

# Write options for rows of about 1 MB. Readers decode a whole row group at once, so small row groups bound their
# memory use regardless of batch size.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "8",
    "parquet.page.size.row.check.min": "1",
}

# Write options for high-cardinality measures whose values repeat only in nearby rows. Dictionary encoding would hide
# those repeats from the compression codec.
WIDE_TABLE_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

# This non-Parquet file makes plain Parquet reads fail where they would otherwise mix old and new rows.
_WARNING_FILE = "README.txt"
_VERSIONED_TABLE_WARNING = "This folder holds several versions of a table. Read it with wattloom.SavedTable or through the catalog.\n"
_OVERWRITE_WARNING = "Partitions beside this folder are being overwritten, or the job that did so has stopped.\n"

_TABLE_COMMENT = "Saved by wattloom"
_CATALOG_LOCK = threading.RLock()

# Once this marker exists, Spark's dynamic partition overwrite moves the staged partitions into place one at a time.
_OVERWRITE_MARKER_GLOB = ".spark-staging-*/_SUCCESS"


class UnfinishedWriteError(RuntimeError):
    """Raised when an overwrite has committed only some of its partitions. Rerun its job to complete the table."""


class _PartitionWrite(NamedTuple):
    """The version that last wrote a partition, and the partition's directory (None if empty or unfinished)."""

    version: Version
    folder: str | None = None
    is_unfinished: bool = False


def _list_partitions(version: Version, pattern: str) -> dict[int, str]:
    return {
        int(name.rpartition("=")[2]): f"{version.name}/{name}"
        for name in version.names(pattern)
    }


class SavedTable:
    """A versioned, single-writer table stored under ``path`` and registered in the catalog as ``name``.

    Setting ``partition_by`` to an integer column enables partition pruning and per-partition overwrites.
    ``rebalance`` then coalesces each small partition into one file and splits large ones across tasks. This costs a
    shuffle, which is best avoided for very wide rows. ``options`` are passed to the Parquet writer.

    A version is deleted once it is fully superseded, but only if this instance wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        name: str | None = None,
        rebalance: bool = True,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._partition_by = partition_by
        self._rebalance = rebalance
        self._options = dict(options or {})
        self.path, self._uri = self._versions.path, self._versions.uri
        slug = re.sub("[^a-z0-9]+", "_", self._uri.rpartition("/")[2].lower())[:40]
        self.name = (
            name
            or f"wattloom_{slug}_{hashlib.sha256(self._uri.encode()).hexdigest()[:12]}"
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions.completed())

    @property
    def versions(self) -> list[Version]:
        """The active versions: the latest full overwrite and all subsequent partition overwrites."""
        committed = self._versions.completed()
        for base_index in reversed(range(len(committed))):
            if committed[base_index].notes["replaces"] is None:
                return committed[base_index:]
        raise FileNotFoundError(f"no table has been saved at {self.path}")

    @property
    def properties(self) -> dict:
        """The custom properties that writers stored with the data."""
        return self._versions.newest().notes["properties"]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, optionally only from ``partitions``. Files in pruned partitions are not listed."""
        with _CATALOG_LOCK:
            if (metadata := self._publish()) is None:
                raise UnfinishedWriteError(
                    f"an overwrite of {self.path} is unfinished; rerun its job if that stopped"
                )
            df = self._spark.table(self.name).selectExpr(
                *map(quote, metadata["columns"])
            )
        return (
            df
            if partitions is None
            else df.where(is_in(quote(metadata["partition_by"]), partitions))
        )

    def partitions(self) -> set[int]:
        """Return the non-empty partitions. Unfinished partitions count as missing so that jobs rebuild them."""
        return {
            partition
            for partition, write in self._last_writes(self.versions).items()
            if write.folder
        }

    def unfinished(self) -> set[int]:
        """Return the partitions that an overwrite has staged but not yet committed."""
        return {
            partition
            for partition, write in self._last_writes(self.versions).items()
            if write.is_unfinished
        }

    def changed_since(self, version_number: int) -> set[int]:
        """Return the partitions written or emptied by versions after ``version_number``."""
        return {
            partition
            for partition, write in self._last_writes(self.versions).items()
            if write.version.number > version_number
        }

    def superseded_folders(self) -> list[str]:
        """List obsolete directories from earlier or failed runs. The owner may delete them while no write is active."""
        return [version.path for version in self._superseded()]

    def create_if_absent(self, schema: StructType, **properties: object) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._begin().complete(self._notes(schema, None, {}, properties))

    def replace(self, rows: DataFrame, **properties: object) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return the saved data."""
        self._write(rows, self._notes(rows.schema, None, {}, properties))
        return self.read()

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[int],
        defaults: Mapping[str, str] | None = None,
        **properties: object,
    ) -> None:
        """Atomically overwrite the given partitions with ``rows``, leaving the others unchanged.

        ``rows`` may add columns. In the other partitions, new columns read as their ``defaults``, or else as null.
        """
        partition_col = quote(self._partition_by)
        error_expr = (
            "raise_error('a row lies in a partition that is not being replaced')"
        )
        # Attach the check to a data column. On the partition column it would hide the sort order and force a re-sort.
        data_col = next(name for name in rows.columns if name != self._partition_by)
        validated_df = with_columns(
            rows,
            {
                data_col: f"if({is_in(partition_col, partitions)}, {quote(data_col)}, {error_expr})"
            },
        )
        self._write(
            validated_df,
            self._notes(rows.schema, sorted(partitions), defaults or {}, properties),
        )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. Repeated calls in a run reuse that run's version directory.

        This uses Spark's dynamic partition overwrite, which commits partitions one at a time. A run killed mid-commit
        leaves the table unreadable until the remaining partitions are rewritten, so use it for recomputable data.
        """
        metadata = self._notes(rows.schema, [], {}, {})
        latest_version = self._versions.newest()
        if (
            latest_version.is_own
            and latest_version.notes["columns"] == metadata["columns"]
        ):
            warning_dir = Folder(
                self._spark, f"{latest_version.path}/overwriting-{uuid.uuid4().hex[:8]}"
            )
            warning_dir.create()
            warning_dir.write_text(_WARNING_FILE, _OVERWRITE_WARNING)
            self._writer(rows).option("partitionOverwriteMode", "dynamic").parquet(
                latest_version.path, mode="overwrite"
            )
            warning_dir.remove()
            self._publish()
        else:
            self._write(rows, metadata)

    def compact(self) -> str:
        """Copy the current rows to one plain Parquet directory for readers without a catalog, and return its path."""
        self.replace(self.read(), **self.properties)
        return self.versions[-1].path

    def _notes(
        self,
        schema: StructType,
        replaced_partitions: list[int] | None,
        defaults: Mapping,
        properties: dict,
    ) -> dict:
        """Build metadata for a version that overwrites ``replaced_partitions`` (None for all) and those it contains."""
        columns = {field.name: field.dataType.simpleString() for field in schema}
        if replaced_partitions is not None:
            current_metadata = self._versions.newest().notes
            if (
                not self._partition_by
                or current_metadata["partition_by"] != self._partition_by
            ):
                raise ValueError(
                    f"the table at {self.path} is not partitioned by {self._partition_by}"
                )
            if missing_columns := current_metadata["columns"].items() - columns.items():
                raise ValueError(
                    f"the rows lack columns of the table at {self.path}: {sorted(missing_columns)}"
                )
            defaults, properties = (
                current_metadata["defaults"] | defaults,
                current_metadata["properties"] | properties,
            )
        field_metadata = {
            name: {"CURRENT_DEFAULT": value} for name, value in defaults.items()
        }
        fields = [
            StructField(
                field.name, field.dataType, metadata=field_metadata.get(field.name)
            )
            for field in schema
        ]
        ddl = StructType(fields).toNullable().toDDL()
        layout = {"columns": columns, "ddl": ddl, "partition_by": self._partition_by}
        return layout | {
            "replaces": replaced_partitions,
            "defaults": defaults,
            "properties": properties,
        }

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        options = self._options | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        if not self._partition_by:
            return rows.write.options(**options)
        output_df = (
            rows.hint("rebalance", self._partition_by) if self._rebalance else rows
        )
        return output_df.write.options(**options).partitionBy(self._partition_by)

    def _begin(self) -> Version:
        """Start a new version. Spark discovers partitions at any depth, but unpartitioned files only at the root."""
        if self._versions.any_begun() and not self._versions.holds(_WARNING_FILE):
            self._versions.write_text(_WARNING_FILE, _VERSIONED_TABLE_WARNING)
        return self._versions.begin(first_in_place=not self._partition_by)

    def _write(self, rows: DataFrame, metadata: dict) -> None:
        version = self._begin()
        version.describe(metadata)
        self._writer(rows).parquet(version.path, mode="append")
        with _CATALOG_LOCK:
            self._publish()
            for old_version in self._superseded():
                if old_version.is_own:
                    old_version.remove()

    def _last_writes(self, versions: list[Version]) -> dict[int, _PartitionWrite]:
        writes = {}
        for version in versions:
            writes |= dict.fromkeys(
                version.notes["replaces"] or (), _PartitionWrite(version)
            )
            writes |= {
                partition: _PartitionWrite(version, folder)
                for partition, folder in _list_partitions(version, "*=*").items()
            }
            for marker in version.names(_OVERWRITE_MARKER_GLOB):
                staged_partitions = _list_partitions(
                    version, f"{marker.partition('/')[0]}/*=*"
                )
                writes |= dict.fromkeys(
                    staged_partitions, _PartitionWrite(version, is_unfinished=True)
                )
        return writes

    def _superseded(self) -> list[Version]:
        versions = self.versions
        retained_versions = {
            versions[0],
            versions[-1],
            *(write.version for write in self._last_writes(versions).values()),
        }
        return [
            version
            for version in self._versions.begun()
            if version not in retained_versions
        ]

    def _publish(self) -> dict | None:
        """Point the catalog at the active versions if it is stale, and return the latest version's metadata.

        If an overwrite is unfinished, drop the table from the catalog instead and return None.
        """
        with _CATALOG_LOCK:
            versions = self.versions
            catalog = self._spark.catalog
            writes = self._last_writes(versions)
            partition_dirs = {
                partition: write.folder
                for partition, write in writes.items()
                if write.folder
            }
            state = repr(
                [
                    self._uri,
                    versions[-1].name,
                    versions[-1].notes["ddl"],
                    sorted(partition_dirs.items()),
                ]
            )
            comment = (
                f"{_TABLE_COMMENT} ({hashlib.sha256(state.encode()).hexdigest()[:16]})"
            )
            entry = (
                catalog.getTable(self.name) if catalog.tableExists(self.name) else None
            )
            if entry and not (
                entry.tableType == "EXTERNAL"
                and (entry.description or "").startswith(_TABLE_COMMENT)
            ):
                raise ValueError(f"the catalog has another table named {self.name}")
            if any(write.is_unfinished for write in writes.values()):
                self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                return None
            if not entry or entry.description != comment:
                self._register(versions[-1], partition_dirs, comment)
            catalog.refreshTable(self.name)
            return versions[-1].notes

    def _register(
        self, latest_version: Version, partition_dirs: Mapping[int, str], comment: str
    ) -> None:
        """Register the table under a staging name, then rename it, so readers never see a partial set of partitions."""
        sql = self._spark.sql
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        partition_col = latest_version.notes["partition_by"]
        storage_clause = f"OPTIONS (pathGlobFilter '*.parquet') LOCATION {literal(latest_version.uri)}"
        if partition_col:
            storage_clause = (
                f"PARTITIONED BY ({quote(partition_col)}) LOCATION {literal(self._uri)}"
            )
        sql(
            f"CREATE TABLE {staging_table} ({latest_version.notes['ddl']}) USING parquet {storage_clause} COMMENT {literal(comment)}"
        )
        partition_specs = [
            f"PARTITION ({quote(partition_col)} = {value}) LOCATION {literal(f'{self._uri}/{folder}')}"
            for value, folder in partition_dirs.items()
        ]
        if partition_specs:
            sql(f"ALTER TABLE {staging_table} ADD {' '.join(partition_specs)}")
        sql(f"DROP TABLE IF EXISTS {self.name}")
        sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")


class AppendOnlyLog:
    """An append-only table of numbered entries. Rewriting an entry replaces it, so retries are idempotent."""

    _ENTRY = "log_entry"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SavedTable(spark, path, self._ENTRY)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty log if it does not exist."""
        self.table.create_if_absent(
            StructType([*schema, *StructType.fromDDL(f"{self._ENTRY} int")])
        )

    def append(self, rows: DataFrame, entry_id: int | None = None) -> None:
        """Write ``rows`` as entry ``entry_id``, which defaults to the next entry number."""
        entry_id = (
            max(self.table.partitions(), default=0) + 1
            if entry_id is None
            else entry_id
        )
        self.table.overwrite_partitions(
            with_columns(rows, {self._ENTRY: f"{entry_id:d}"})
        )

    def read(self) -> DataFrame:
        """Read the rows of all entries."""
        return self.table.read().drop(self._ENTRY)
