"""Maintain a table with one current record per flight as duplicates and corrections are merged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from airstats.operators.records import (
    FLIGHT_DEDUP_KEY,
    VERSION_ORDER,
    with_flight_dedup_key,
    deduplicate_records,
)
from airstats.schemas import extend_schema
from airstats.sinks.tables import FolderTable, by_month
from airstats.workspace import scratch_scope, materialize

_MONTH_PARTITIONING = by_month("flightdate")


def _resolve_latest_versions(records: DataFrame) -> DataFrame:
    """Deduplicate records and set ``versions`` and ``first_reported_at`` on each flight's latest version.

    The latest versions are selected using only the key and ordering columns, then joined back to the full
    records on record_id. It is unique at that point, so a flight with many corrections does not skew the join.
    """
    latest_versions = (
        deduplicate_records(records, *FLIGHT_DEDUP_KEY, "reported_at")
        .groupBy(*FLIGHT_DEDUP_KEY)
        .agg(
            F.max(F.struct(*VERSION_ORDER))["record_id"].alias("record_id"),
            F.count(F.lit(1)).alias("versions"),
            F.min("reported_at").alias("first_reported_at"),
        )
        .drop(*FLIGHT_DEDUP_KEY)
    )
    resolved = records.dropDuplicates(["record_id"]).join(
        latest_versions.hint("merge"), "record_id", "left"
    )
    return (
        resolved.select("*", _MONTH_PARTITIONING.column())
        .hint("rebalance", _MONTH_PARTITIONING.name)
        .drop(_MONTH_PARTITIONING.name)
    )


def _merge_records(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Combine and deduplicate existing and incoming records, marking each as current or superseded.

    Most flights have a single row. If the key hashes of the other flights can be broadcast, only their rows are
    shuffled. A hash collision is harmless: both flights just go through full version resolution.
    """
    records = with_flight_dedup_key(
        stored.select(*arrived.columns).unionByName(arrived)
    )
    records = records.withColumn("flight_hash", F.xxhash64(*FLIGHT_DEDUP_KEY))
    duplicate_hashes = materialize(
        records.groupBy("flight_hash").count().filter(F.col("count") > 1).drop("count")
    )
    if duplicate_hashes.small:
        hashes = F.broadcast(duplicate_hashes.frame)
        single_version = records.join(hashes, "flight_hash", "left_anti").withColumns(
            {"versions": F.lit(1), "first_reported_at": F.col("reported_at")}
        )
        resolved = _resolve_latest_versions(
            records.join(hashes, "flight_hash", "left_semi")
        ).unionByName(single_version)
    else:
        resolved = _resolve_latest_versions(records)
    return resolved.withColumn(
        "state", F.when(F.isnull("versions"), "superseded").otherwise("current")
    )


class CurrentFlights:
    """A table of flight records with the given schema at ``path``, partitioned by state and month.

    ``path``/state=current holds the current records with all their columns. Superseded records are retained in
    their own partition, so that a redelivered record is recognised and not counted as a new version.
    """

    def __init__(self, spark: SparkSession, path: str, record_schema: StructType):
        schema = extend_schema(
            record_schema,
            versions=LongType(),
            first_reported_at=TimestampNTZType(),
            state=StringType(),
        )
        self.table = FolderTable(
            spark, path, schema, _MONTH_PARTITIONING, split_by="state", gather=False
        )

    def merge(self, flights: DataFrame) -> None:
        """Merge records, rewriting only the affected months. Merges are idempotent and order-independent."""
        with scratch_scope():
            self.table.merge(flights, _merge_records)

    def read(self) -> DataFrame:
        """Return each flight's current record, with its version count and the time it was first reported."""
        return self.table.read().filter(F.col("state") == "current").drop("state")
