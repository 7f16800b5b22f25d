"""Warehouse audits and keyed loads over a snapshot folder. Loads run against a copy of the snapshot's table."""

from pyspark.sql import DataFrame, SparkSession

from airstats.sources.snapshot import read_table
from airstats.warehouse import audits, export, history, keyed_loads, rules
from airstats.warehouse.targets import copy_warehouse_to_scratch
from airstats.workspace import make_scratch_path


def _staged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "staged_stats")


def _read_warehouse_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "warehouse_stats")


def oldest_airport_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten oldest rows of the warehouse table."""
    return export.get_oldest_rows(_read_warehouse_stats(spark, sf_dir))


def warehouse_sorted_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the warehouse table as sorted CSV and read it back with each row's position in the files."""
    export_path = make_scratch_path(spark, "export")
    export.export_sorted(_read_warehouse_stats(spark, sf_dir), export_path)
    return export.read_export(spark, export_path)


def stats_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the staged rows that violate each validation rule, per run."""
    return rules.count_violations(_staged(spark, sf_dir), "run_id")


def stats_target_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid staged rows and return the valid ones cast to the warehouse types."""
    return rules.validate_and_quarantine(
        _staged(spark, sf_dir), make_scratch_path(spark, "rejects")
    ).fitting


def rejected_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged rows that a load would reject, with the rules each one violates."""
    return rules.get_invalid_rows(_staged(spark, sf_dir))


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate (airport, date) keys in the warehouse table."""
    return audits.find_duplicate_keys(_read_warehouse_stats(spark, sf_dir))


def stats_consistency_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find loaded measures that are missing, out of range or inconsistent with the counts."""
    return audits.find_inconsistent_measures(_read_warehouse_stats(spark, sf_dir))


def missing_airport_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date gaps for each airport in the warehouse table."""
    return audits.missing_days(_read_warehouse_stats(spark, sf_dir))


def staged_vs_warehouse_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the latest staged statistics with the warehouse table by key."""
    return audits.compare_with_staged(
        _read_warehouse_stats(spark, sf_dir), _staged(spark, sf_dir)
    )


def stats_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the revision history of each airport-day's counts to a table and read it back."""
    table = history.open_history_table(spark, make_scratch_path(spark, "history"))
    table.write(history.build_revision_history(_staged(spark, sf_dir)), "overwrite")
    return table.read()


def load_new_keys_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table after appending only the missing airport-days."""
    target = copy_warehouse_to_scratch(spark, sf_dir)
    keyed_loads.load_new_keys(
        _staged(spark, sf_dir), target, make_scratch_path(spark, "rejects")
    )
    return target.read()


def load_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table after upserting the latest staged rows, with each row's action."""
    target = copy_warehouse_to_scratch(spark, sf_dir, divide_by="month")
    return keyed_loads.upsert(
        _staged(spark, sf_dir), target, make_scratch_path(spark, "rejects")
    ).rows


def load_replace_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table after overwriting only the recomputed daily partitions."""
    target = copy_warehouse_to_scratch(spark, sf_dir, divide_by="day")
    keyed_loads.replace_days(
        _staged(spark, sf_dir), target, make_scratch_path(spark, "rejects")
    )
    return target.read()


def warehouse_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table deduplicated to one row per airport and day."""
    return keyed_loads.deduplicate(copy_warehouse_to_scratch(spark, sf_dir))
