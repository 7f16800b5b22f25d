"""Write-ahead log for tables that cannot replace rows atomically."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstats import filesystem
from airstats.filesystem import ManagedDirectory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    """A write-ahead log that stages new rows in ``folder`` before ``publish`` writes them to the table.

    The table is not modified until all new rows are staged. If a job is interrupted while publishing, its entry
    remains and :meth:`recover` replays it. ``publish`` must therefore be idempotent, and the table must have only
    one writer at a time. The second argument to ``publish`` indicates whether to overwrite the entire table.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    publish: Callable[[DataFrame, bool], None]

    def apply(
        self, rows: DataFrame, change_id: str | None = None, *, whole: bool = False
    ) -> None:
        """Stage ``rows`` as a journal entry, publish them, and record ``change_id`` (if given) as the latest."""
        entry = ManagedDirectory(self.spark, f"{self.folder}/entries", "change")
        try:
            rows.write.parquet(f"{entry.path}/rows")
        except Exception:
            entry.remove()
            raise
        self._note(
            f"{entry.path}/ready", json.dumps({"change_id": change_id, "whole": whole})
        )
        self._publish(entry.path, change_id, whole)
        entry.remove()

    def is_latest(self, change_id: str) -> bool:
        """Return whether ``change_id`` is the last change ID that was fully published to the table."""
        marker_path = f"{self.folder}/latest"
        return (
            filesystem.exists(self.spark, marker_path)
            and filesystem.read_text(self.spark, marker_path) == change_id
        )

    def recover(self) -> None:
        """Replay fully staged entries left by an interrupted job. Incomplete entries are skipped."""
        for entry_name in filesystem.names(self.spark, f"{self.folder}/entries"):
            entry_path = f"{self.folder}/entries/{entry_name}"
            if filesystem.exists(self.spark, f"{entry_path}/ready"):
                self._publish(
                    entry_path,
                    **json.loads(
                        filesystem.read_text(self.spark, f"{entry_path}/ready")
                    ),
                )
                log.warning(
                    "completed the interrupted change %s, whose folder may now be removed",
                    entry_path,
                )

    def _note(self, path: str, text: str) -> None:
        with filesystem.replacing(self.spark, path) as temp_path:
            filesystem.write_text(self.spark, temp_path, text)

    def _publish(self, entry_path: str, change_id: str | None, whole: bool) -> None:
        reader = self.spark.read.format("parquet").schema(self.schema)
        self.publish(filesystem.load(self.spark, reader, f"{entry_path}/rows"), whole)
        if change_id:
            self._note(f"{self.folder}/latest", change_id)
        filesystem.move(self.spark, {f"{entry_path}/ready": f"{entry_path}/published"})
