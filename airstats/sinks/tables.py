"""The sink table interface that jobs write to, and a basic implementation backed by a directory of files."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StructType

from airstats import filesystem
from airstats.schemas import extend_schema, quote_identifier
from airstats.session import SMALL_WRITE_SETTINGS, using_settings
from airstats.sinks.journal import Journal

SAVE_MODES = ("append", "overwrite", "error", "ignore")

# Placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Takes the existing rows and the incoming changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """A partition spec for reads and overwrites: the column ``name``, derived from the SQL ``expression``.

    Set ``sorted_by`` if a partition holds non-contiguous ranges of a column. Files are sorted by it for data skipping.
    """

    name: str
    expression: str
    kind: DataType
    sorted_by: str | None = None

    def column(self) -> Column:
        """Return the partition column expression."""
        return F.expr(self.expression).alias(self.name)

    def folder_of(self, value: object) -> str:
        """Return the directory name for a partition value."""
        return f"{self.name}={_NULL_PARTITION if value is None else value}"

    def value_of(self, folder: str) -> str | None:
        """Parse the partition value from a directory name, as a string or None for the null partition."""
        return None if folder == self.folder_of(None) else folder.partition("=")[2]


def by_day(column: str) -> Partitioning:
    """Partition by the value of a date column."""
    return Partitioning("day", column, DateType())


def by_month(column: str) -> Partitioning:
    """Partition by the month of a date or timestamp column."""
    return Partitioning("month", f"trunc(CAST({column} AS DATE), 'month')", DateType())


def by_id_range(column: str, width: int = 4096, partitions: int = 1024) -> Partitioning:
    """Assign ID ranges round-robin to a fixed number of partitions, so that recent IDs are co-located."""
    return Partitioning(
        "id_range", f"pmod({column} div {width}, {partitions})", LongType(), column
    )


def validate_save_mode(mode: str) -> None:
    """Raise ValueError if ``mode`` is not a supported save mode."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}")


class Table(ABC):
    """A table with a fixed schema and one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partitioning = partitioning

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def recover(self) -> None:
        """Complete a replace operation left unfinished by an interrupted job."""

    @abstractmethod
    def _load(self) -> DataFrame:
        """Load the existing table, including its partition column."""

    @abstractmethod
    def _save(self, rows: DataFrame, mode: str) -> None:
        """Implement :meth:`write` for rows that already conform to the table schema."""

    @abstractmethod
    def _replace(self, rows: DataFrame) -> None:
        """Implement :meth:`replace` for rows that already conform to the table schema."""

    def _conform(self, rows: DataFrame) -> DataFrame:
        columns = (
            (quote_identifier(field.name), field.dataType.simpleString())
            for field in self.schema
        )
        return rows.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns)
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = (f"NULL AS {quote_identifier(name)}" for name in self.schema.names)
        return self._conform(self.spark.range(0).selectExpr(*null_exprs)).limit(0)

    def _load_partitions(self, values: Sequence[object]) -> DataFrame | None:
        """Like :meth:`_load`, but covering at least the given partitions. Return None if they are known to be empty."""
        return self._load() if self.exists() else None

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table doesn't exist."""
        return self._conform(self._load()) if self.exists() else self._no_rows()

    def count(self) -> int:
        """Return the row count by querying the table."""
        return self._load().count() if self.exists() else 0

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        """Read the given partitions and prune the rest. ``None`` selects the null partition."""
        if (rows := self._load_partitions(values)) is None:
            return self._no_rows()
        partition_col = F.col(self.partitioning.name)
        predicate = partition_col.isin([value for value in values if value is not None])
        return self._conform(
            rows.filter(
                predicate | partition_col.isNull() if None in values else predicate
            )
        )

    def read_near(self, changes: DataFrame) -> DataFrame:
        """Read the partitions affected by ``changes``, or all rows if the table is unpartitioned."""
        if self.partitioning is None or not self.exists():
            return self.read()
        # Safe to collect: one value per partition, bounded by the date range or the fixed partition count.
        affected_partitions = (
            changes.select(self.partitioning.column().cast("string"))
            .distinct()
            .collect()
        )
        return self.read_partitions([value for (value,) in affected_partitions])

    def write(self, rows: DataFrame, mode: str) -> None:
        """Write ``rows`` in one of Spark's four save modes."""
        validate_save_mode(mode)
        self.recover()
        self._save(self._conform(rows), mode)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions affected by ``rows``, or the whole table if it is unpartitioned.

        ``rows`` may be derived from the table itself. An interruption at any point loses no data: either the
        old rows remain, or the next write completes the change.
        """
        self.recover()
        self._replace(self._conform(rows))

    def merge(self, changes: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        An interrupted merge is retried, so it must be idempotent, like an upsert.
        """
        self.recover()
        merged_df = self._conform(merge_fn(self.read_near(changes), changes))
        if self.exists():
            self._replace(merged_df)
        else:
            self._save(merged_df, "append")


class FolderTable(Table):
    """A directory of Parquet or ORC files, with one subdirectory per partition and a journal alongside it.

    ``split_by`` names a schema column to use as the top-level partition, so that each of its values can be
    read as a separate table. ``gather`` rebalances rows by partition before writing, which is unnecessary if
    each task holds rows for only a few partitions. ``retain`` is a SQL predicate: a replace drops the rows
    that don't satisfy it, and can therefore empty a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        *,
        split_by: str | None = None,
        gather: bool = True,
        retain: str | None = None,
        file_format: str = "parquet",
    ):
        self.path = path.rstrip("/")
        super().__init__(spark, self.path, schema, partitioning)
        self.file_format = file_format
        self._retain = retain
        self._layout_checked = False
        self._gathers = gather and partitioning is not None
        self._levels = [
            name for name in (split_by, partitioning and partitioning.name) if name
        ]
        self._journal = Journal(spark, f"{self.path}.journal", schema, self._publish)

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def recover(self) -> None:
        self._journal.recover()

    def merge_once(
        self, changes: DataFrame, merge_fn: MergeFunction, change_id: str
    ) -> None:
        """Like :meth:`merge`, but replaying the latest ``change_id`` is a no-op, so additive merges are safe."""
        self.recover()
        if not self._journal.is_latest(change_id):
            self._journal.apply(
                self._conform(merge_fn(self.read_near(changes), changes)), change_id
            )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Write ``rows`` with dynamic partition overwrite, bypassing the journal. Never empties a partition."""
        self._check_layout()
        self._write_files(self._conform(rows), "overwrite", "dynamic")

    def _check_layout(self) -> None:
        """Reject a directory with a different partition layout, which would cause missing or duplicate rows."""
        if self._layout_checked:
            return
        expected = self._levels[0] if self._levels else None
        for entry in islice(filesystem.find(self.spark, self.path, "[!_.]*"), 1):
            name = entry.rpartition("/")[2]
            actual = name.partition("=")[0] if "=" in name else None
            if actual != expected:
                raise ValueError(
                    f"{self.path} is divided by {actual or 'nothing'}, not by {expected or 'nothing'}"
                )
            self._layout_checked = True

    def _load(self, *folders: str) -> DataFrame:
        self._check_layout()
        schema = self.schema
        if self.partitioning:
            schema = extend_schema(
                schema, **{self.partitioning.name: self.partitioning.kind}
            )
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        return filesystem.load(self.spark, reader, *folders or [self.path])

    def _load_partitions(self, values: Sequence[object]) -> DataFrame | None:
        if len(self._levels) > 1:
            return super()._load_partitions(values)
        self._check_layout()
        folders = filesystem.existing(
            self.spark, self.path, map(self.partitioning.folder_of, values)
        )
        return self._load(*folders) if folders else None

    def _write_files(self, rows: DataFrame, mode: str, overwrite_mode: str) -> None:
        if self.partitioning:
            rows = rows.select("*", self.partitioning.column())
        if self._gathers:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *self._levels)
        if self.partitioning and self.partitioning.sorted_by:
            rows = rows.sortWithinPartitions(*self._levels, self.partitioning.sorted_by)
        writer = (
            rows.write.format(self.file_format)
            .mode(mode)
            .option("partitionOverwriteMode", overwrite_mode)
        )
        with using_settings(self.spark, SMALL_WRITE_SETTINGS if self._gathers else {}):
            writer.partitionBy(*self._levels).save(self.path)

    def _save(self, rows: DataFrame, mode: str) -> None:
        if mode == "append":
            self._check_layout()
        if mode == "overwrite" and self.exists():
            self._journal.apply(rows, whole=True)
        else:
            self._write_files(rows, mode, "static")

    def _replace(self, rows: DataFrame) -> None:
        self._check_layout()
        self._journal.apply(rows)

    def _publish(self, rows: DataFrame, whole: bool) -> None:
        by_partition = self.partitioning and not whole
        self._write_files(
            rows.filter(self._retain or "true"),
            "overwrite",
            "dynamic" if by_partition else "static",
        )
        if by_partition and self._retain:
            # Dynamic overwrite skips partitions with no output rows, so truncate those explicitly.
            partitions = rows.groupBy(self.partitioning.column()).agg(
                F.bool_or(F.expr(self._retain)).alias("stays")
            )
            for value, _ in partitions.filter(~F.col("stays")).collect():
                writer = rows.limit(0).write.format(self.file_format).mode("overwrite")
                writer.save(f"{self.path}/{self.partitioning.folder_of(value)}")
