"""Load job: write staged CSV files to the warehouse table and reconcile the row counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airstats import filesystem
from airstats.previews import log_rows
from airstats.quality.stats_files import read_strictly
from airstats.sinks.tables import FolderTable, Table, validate_save_mode
from airstats.sources.stats_files import read_stats_files
from airstats.warehouse.export import EXPORT_SORT_COLUMNS
from airstats.warehouse.rules import ValidationResult, validate_and_quarantine

log = logging.getLogger(__name__)

DEFAULT_MODE = "append"
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a single load. ``outcome`` is ``loaded``, ``skipped`` or ``refused``."""

    mode: str
    outcome: str
    rows_source: int
    rows_rejected: int
    rows_before: int
    rows_after: int

    @property
    def rows_found(self) -> int:
        """The target row count to reconcile: rows added in append mode, otherwise the table's total."""
        return (
            self.rows_after - self.rows_before
            if self.mode == "append"
            else self.rows_after
        )

    @property
    def counts_match(self) -> bool:
        """Whether the source and target row counts reconcile."""
        return self.rows_found == self.rows_source


class TargetExistsError(RuntimeError):
    """Raised when a load in ``error`` mode targets an existing table. The table is left unchanged."""

    def __init__(self, target: Table, report: LoadReport):
        super().__init__(
            f"{target.name} exists already and holds {report.rows_after} rows"
        )
        self.report = report


def load_validated_rows(
    validated: ValidationResult, target: Table, mode: str
) -> LoadReport:
    """Write the valid rows in ``mode`` and reconcile the row counts. A mismatch only logs a warning."""
    target.recover()
    outcome = (
        {"error": "refused", "ignore": "skipped"}.get(mode, "loaded")
        if target.exists()
        else "loaded"
    )
    rows_before = target.count()
    if outcome == "loaded":
        target.write(validated.fitting, mode)
    report = LoadReport(
        mode,
        outcome,
        validated.rows_fitting,
        validated.rows_rejected,
        rows_before,
        target.count(),
    )

    log.info("%s: %s", target.name, report)
    if outcome == "refused":
        raise TargetExistsError(target, report)
    if not report.counts_match:
        log.warning(
            "%s: %d rows to load, but %d found",
            target.name,
            report.rows_source,
            report.rows_found,
        )
    return report


def load_rows(
    stats_df: DataFrame, target: Table, rejects_path: str, mode: str = DEFAULT_MODE
) -> LoadReport:
    """Quarantine the invalid rows of ``stats_df`` in ``rejects_path`` and load the valid ones.

    ``append`` adds the rows and ``overwrite`` replaces the table's contents. ``error`` and ``ignore`` only
    write to a new table; if it already exists, ``error`` raises and ``ignore`` skips the write.
    """
    validate_save_mode(mode)
    log_rows(log, "first rows to load", stats_df, PREVIEW_ROWS)
    report = load_validated_rows(
        validate_and_quarantine(stats_df, rejects_path), target, mode
    )
    log_rows(
        log,
        f"oldest rows of {target.name}",
        target.read().orderBy(*EXPORT_SORT_COLUMNS),
        PREVIEW_ROWS,
    )
    return report


def load_files(
    path: str,
    target: Table,
    rejects_path: str,
    mode: str = DEFAULT_MODE,
    *,
    strict: bool = False,
) -> LoadReport:
    """Load a staging directory or file. With ``strict``, fail before writing if any file is malformed."""
    if isinstance(target, FolderTable):
        filesystem.validate_output_path(target.spark, target.path, path, rejects_path)
    reader = read_strictly if strict else read_stats_files
    return load_rows(reader(target.spark, path), target, rejects_path, mode)
