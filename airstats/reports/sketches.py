"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType

from airstats.functions.times import month_start
from airstats.operators.records import all_not_null
from airstats.schemas import schema_of
from airstats.sinks.tables import FolderTable

SKETCH_SCHEMA = schema_of(airport=StringType(), month=DateType(), sketch=BinaryType())

# 2 ** 12 HyperLogLog registers give a standard error of 1.6%.
SKETCH_BITS = 12

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _merge_sketches(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("airport", "month")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


class AircraftSketches:
    """A table at ``path`` with one HyperLogLog sketch of departing aircraft per airport and month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = FolderTable(spark, path, SKETCH_SCHEMA)

    def add(self, flights: DataFrame) -> None:
        """Merge flights into the sketches. Idempotent: adding the same flights again does not change the estimates."""
        # hll_sketch_agg ignores empty strings, so hash the tail number to count them too.
        tail_number_hash = F.xxhash64("tail_number")
        sketches = (
            flights.filter(all_not_null("origin", "flightdate", "tail_number"))
            .groupBy(
                F.col("origin").alias("airport"),
                month_start("flightdate").alias("month"),
            )
            .agg(F.hll_sketch_agg(tail_number_hash, SKETCH_BITS).alias("sketch"))
        )
        self.table.merge(sketches, _merge_sketches)

    def estimates(self) -> DataFrame:
        """Estimate distinct aircraft per airport and month. A null month marks an airport's overall estimate."""
        monthly_sketches = self.table.read()
        overall_sketches = monthly_sketches.groupBy("airport").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
        return monthly_sketches.unionByName(
            overall_sketches, allowMissingColumns=True
        ).select("airport", "month", F.hll_sketch_estimate("sketch").alias("aircraft"))


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of departure delay per airport and year."""
    estimates = F.percentile_approx(
        "dep_delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        flights.filter(all_not_null("origin", "flightdate", "dep_delay"))
        .groupBy(F.col("origin").alias("airport"), F.year("flightdate").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("measured_flights"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
