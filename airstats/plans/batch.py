"""Run the transform and load stages in sequence. They exchange statistics only through a CSV staging directory."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from airstats import filesystem
from airstats.plans.load import DEFAULT_MODE, LoadReport, load_files
from airstats.plans.transform import (
    TransformReport,
    read_output,
    transform_files,
    write_daily_stats,
)
from airstats.sinks.tables import Table
from airstats.warehouse.keyed_loads import append_missing_keys
from airstats.warehouse.rules import BATCH_RULES, validate_and_quarantine

log = logging.getLogger(__name__)


def transform_then_load(
    input_dir: str, work: str, target: Table, mode: str = DEFAULT_MODE
) -> tuple[TransformReport, LoadReport]:
    """Transform the flight files in ``input_dir`` into ``work``/handover, then load that directory.

    A failed transform raises before the load starts, leaving the target untouched.
    """
    transform_report = transform_files(target.spark, input_dir, f"{work}/handover")
    return transform_report, load_files(
        transform_report.path, target, f"{work}/rejects", mode
    )


class RestartableBatch:
    """A batch that can be interrupted at any point and resumed with the same ``work`` directory.

    Each completed stage writes a marker to ``work``/finished. A restart skips stages that have a marker and
    reruns the rest from the beginning. Both stages are idempotent: the transform overwrites its output, and
    the load appends only the airport-days missing from the target. Use a new directory for each new batch.

    ``read_flights`` is called only if the transform has to run.
    """

    def __init__(self, read_flights: Callable[[], DataFrame], work: str, target: Table):
        self.read_flights = read_flights
        self.work = work
        self.target = target
        self.handover = f"{work}/handover"
        self.rejects = f"{work}/rejects"

    def is_finished(self, stage: str) -> bool:
        """Return whether ``stage`` (``transform`` or ``load``) has a completion marker."""
        return filesystem.exists(self.target.spark, f"{self.work}/finished/{stage}")

    def transform(self) -> None:
        """Write the daily statistics to the staging directory."""
        write_daily_stats(self.read_flights(), self.handover)

    def load(self) -> None:
        """Validate the staged statistics and append the airport-days missing from the target."""
        if not self.is_finished("transform"):
            raise RuntimeError(
                f"{self.handover} is not the output of a finished transform"
            )
        validated = validate_and_quarantine(
            read_output(self.target.spark, self.handover),
            self.rejects,
            "batch",
            BATCH_RULES,
        )
        num_added = append_missing_keys(validated.fitting, self.target)
        log.info(
            "%s: added %d of %d airport-days",
            self.target.name,
            num_added,
            validated.rows_fitting,
        )

    def run(self, until: str = "load") -> list[str]:
        """Run the pending stages up to and including ``until``, mark them finished and return their names."""
        stages = {"transform": self.transform, "load": self.load}
        requested = list(stages)[: list(stages).index(until) + 1]
        pending = [stage for stage in requested if not self.is_finished(stage)]
        log.info("batch %s: stages to run: %s", self.work, ", ".join(pending) or "none")
        for stage in pending:
            stages[stage]()
            filesystem.touch(self.target.spark, f"{self.work}/finished/{stage}")
        return pending
