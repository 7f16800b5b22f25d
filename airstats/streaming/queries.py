"""Queries that replay a full snapshot table through a streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from airstats.sources.snapshot import read_table
from airstats.streaming import disruptions, feed, live_stats, stats
from airstats.streaming.job import StreamJob
from airstats.streaming.replay import replay_lines, replay_rows
from airstats.workspace import make_scratch_path

# The column that defines arrival order for each table.
_ARRIVAL_COLUMNS = {
    "flights": "reported_at",
    "flight_messages": "published_at",
    "staged_stats": "run_id",
}


def _replay(
    job_type: type[StreamJob], spark: SparkSession, sf_dir: str, table: str
) -> DataFrame:
    job = job_type(spark, make_scratch_path(spark, "stream"))
    return replay_rows(job, read_table(spark, sf_dir, table), _ARRIVAL_COLUMNS[table])


def stream_files_to_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily statistics incrementally as flight files land in the input folder."""
    job = stats.FilesToDailyStats(spark, make_scratch_path(spark, "stream"))
    return replay_lines(job, read_table(spark, sf_dir, "flight_file_lines"))


def stream_corrected_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily statistics over streamed records, with corrections replacing earlier versions."""
    return _replay(stats.CorrectedDailyStats, spark, sf_dir, "flights")


def stream_stats_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed statistics into a warehouse table, keeping the latest run's row for each airport-day."""
    return _replay(stats.StatsToWarehouse, spark, sf_dir, "staged_stats")


def stream_feed_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a warehouse table from the status feed, counting each flight by its latest state."""
    return _replay(live_stats.FeedToWarehouse, spark, sf_dir, "flight_messages")


def stream_message_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated status feed messages, each parsed into a typed record or marked as malformed."""
    return _replay(feed.MessageIngest, spark, sf_dir, "flight_messages")


def stream_flight_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current status of every flight in the feed."""
    return _replay(feed.FlightStatus, spark, sf_dir, "flight_messages")


def stream_departure_landing_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match the feed's departures to their landings, keeping unmatched departures."""
    return _replay(feed.DepartureLandingMatch, spark, sf_dir, "flight_messages")


def stream_delay_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three-hour windows in which at least half of an airport's departures were delayed."""
    return _replay(disruptions.DelayAlerts, spark, sf_dir, "flights")


def stream_cancellation_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each airport's cancellations into waves as the records stream in."""
    return _replay(disruptions.CancellationWaves, spark, sf_dir, "flights")
