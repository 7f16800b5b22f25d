"""Loads that respect the key (airport, date), so that running one again changes nothing.

A plain append doubles every airport-day that is loaded twice, because the warehouse declares its key but
doesn't enforce it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.operators.joins import lookup_join
from airstats.operators.ranking import max_row_per_key
from airstats.schemas import STATS_KEY, MEASURES, STATS_COLUMNS
from airstats.sinks.tables import Table, by_day
from airstats.warehouse.rules import validate_and_quarantine
from airstats.workspace import Stored, materialize

log = logging.getLogger(__name__)


def get_latest_per_key(staged: DataFrame) -> DataFrame:
    """Return the row with the highest run_id for each airport and date."""
    return max_row_per_key(staged, STATS_KEY, ["run_id"])


def _materialize_latest_valid(staged: DataFrame, rejects: str) -> Stored:
    return materialize(
        get_latest_per_key(validate_and_quarantine(staged, rejects).fitting).select(
            *STATS_COLUMNS
        )
    )


def _read_candidate_keys(target: Table, source_df: DataFrame) -> DataFrame:
    return target.read_near(source_df).select(*STATS_KEY).distinct()


def append_missing_keys(source_df: DataFrame, target: Table) -> int:
    """Append rows with new keys and return the increase in the target's row count. Expects one row per key."""
    target.recover()
    count_before = target.count()
    target.write(
        source_df.join(
            _read_candidate_keys(target, source_df), list(STATS_KEY), "left_anti"
        ),
        "append",
    )
    return target.count() - count_before


@dataclass(frozen=True)
class NewKeysReport:
    """Counts of the latest staged rows that were added, or skipped because their key already existed."""

    added: int
    skipped: int


def load_new_keys(staged: DataFrame, target: Table, rejects: str) -> NewKeysReport:
    """Append the latest valid row for each airport-day missing from the target. Existing rows are unchanged."""
    with _materialize_latest_valid(staged, rejects) as latest:
        added = append_missing_keys(latest.frame, target)
    log.info("%s: added %d rows, skipped %d", target.name, added, latest.rows - added)
    return NewKeysReport(added, latest.rows - added)


@dataclass(frozen=True)
class UpsertReport:
    """The target's rows labeled with their upsert ``action``, and the row count per action."""

    rows: DataFrame
    inserted: int = 0
    updated: int = 0
    kept: int = 0


def upsert(staged: DataFrame, target: Table, rejects: str) -> UpsertReport:
    """Upsert the latest valid row for each airport-day, replacing all existing rows with that key."""
    target.recover()
    with _materialize_latest_valid(staged, rejects) as latest:
        existing_keys = _read_candidate_keys(target, latest.frame).withColumn(
            "action", F.lit("updated")
        )
        actions = materialize(
            latest.frame.select(*STATS_KEY)
            .join(existing_keys, list(STATS_KEY), "left")
            .fillna({"action": "inserted"})
        )
        target.merge(
            latest.frame,
            lambda old, new: lookup_join(
                old, actions, STATS_KEY, "left_anti"
            ).unionByName(new),
        )

    merged_df = lookup_join(target.read(), actions, STATS_KEY, "left").fillna(
        {"action": "kept"}
    )
    report = UpsertReport(
        merged_df, **dict(merged_df.groupBy("action").count().collect())
    )
    log.info(
        "%s: inserted %d rows, updated %d, kept %d",
        target.name,
        report.inserted,
        report.updated,
        report.kept,
    )
    return report


def replace_days(staged: DataFrame, target: Table, rejects: str) -> int:
    """Overwrite every day that has a valid staged row and return the number of days replaced.

    The target must be an SQL table or a folder partitioned by day, so that other days aren't affected.
    """
    if target.partitioning != by_day("date"):
        raise ValueError(
            f"replacing days needs a table that is divided by day, unlike {target.name}"
        )
    with _materialize_latest_valid(staged, rejects) as latest:
        target.replace(latest.frame)
        row_count, day_count = (
            target.read_near(latest.frame)
            .select(F.count(F.lit(1)), F.count_distinct("date"))
            .first()
        )
    if row_count != latest.rows:
        log.warning(
            "%s: wrote %d rows, but the replaced days hold %d",
            target.name,
            latest.rows,
            row_count,
        )
    log.info("%s: replaced %d days", target.name, day_count)
    return day_count


def deduplicate(target: Table) -> DataFrame:
    """Deduplicate the target by key and verify the written table.

    Keeps the row with the highest total_flights, breaking ties by the highest remaining measures. Returns
    the rewritten table with the number of duplicates dropped per key in ``removed``.
    """
    target.recover()
    deduplicated = materialize(
        max_row_per_key(
            target.read(), STATS_KEY, MEASURES, removed=F.count(F.lit(1)) - 1
        )
    )
    target.replace(deduplicated.frame)

    removed_counts = deduplicated.frame.select(*STATS_KEY, "removed")
    comparison_df = (
        target.read()
        .groupBy(*STATS_KEY)
        .count()
        .join(removed_counts, list(STATS_KEY), "full")
    )
    mismatch_count = comparison_df.filter(
        ~F.col("count").eqNullSafe(1) | F.col("removed").isNull()
    ).count()
    if mismatch_count:
        raise RuntimeError(
            f"after the repair, {mismatch_count} keys of {target.name} are repeated, lost or new"
        )
    log.info("%s: holds each of its %d keys once", target.name, deduplicated.rows)
    return target.read().join(removed_counts, list(STATS_KEY))
