"""External tables accessed through a warehouse-specific Spark connector or JDBC.

Connection options contain credentials. They are passed through unchanged and never logged.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstats.sinks.journal import Journal
from airstats.sinks.tables import Table, by_day
from airstats.workspace import materialize

DEFAULT_CONNECTIONS = 8

# Matches "table not found" errors across connectors. Other errors, such as authentication failures, are re-raised.
_MISSING_TABLE = re.compile(
    r"(PATH|TABLE_OR_VIEW)_NOT_FOUND|does(n't| not) exist|no such table|invalid object name",
    re.IGNORECASE,
)


class ConnectorTable(Table):
    """A table accessed through a Spark data source that accepts the ``dbtable`` option.

    These sources support only the standard save modes, so replacing rows rewrites the entire table and
    requires a ``journal`` directory for crash recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        connector: str,
        options: Mapping[str, str],
        journal: str | None = None,
    ):
        super().__init__(spark, name, schema)
        self.connector = connector
        self._options = dict(options)
        self._journal = (
            Journal(spark, journal, schema, self._publish) if journal else None
        )

    def exists(self) -> bool:
        try:
            self._open(dbtable=self.name)
        except (PySparkException, Py4JJavaError) as error:
            if _MISSING_TABLE.search(str(error)):
                return False
            raise
        return True

    def recover(self) -> None:
        if self._journal:
            self._journal.recover()

    def _open(self, **options: object) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**self._options)
            .options(**options)
            .load()
        )

    def _send(self, rows: DataFrame, table_name: str, mode: str) -> None:
        rows.write.format(self.connector).options(**self._options).option(
            "dbtable", table_name
        ).mode(mode).save()

    def _load(self) -> DataFrame:
        return self._open(dbtable=self.name)

    def _save(self, rows: DataFrame, mode: str) -> None:
        if mode != "overwrite":
            self._send(rows, self.name, mode)
        elif self._journal:
            self._journal.apply(rows, whole=True)
        else:
            # Materialize all new rows before the overwrite deletes the existing ones.
            with materialize(rows) as materialized:
                self._publish(materialized.frame, whole=True)

    def _publish(self, rows: DataFrame, whole: bool) -> None:
        self._send(rows, self.name, "overwrite")

    def _replace(self, rows: DataFrame) -> None:
        if not self._journal:
            raise ValueError(f"replacing rows of {self.name} needs a journal folder")
        self._journal.apply(rows, whole=True)


class JdbcTable(ConnectorTable):
    """A JDBC table with parallel reads and single-transaction writes.

    Spark's JDBC writer commits per task, so a failed job would leave a partial write and a retried task would
    insert duplicates. Instead, tasks write numbered rows to a staging table, and one transaction deduplicates
    and inserts them into the target. The target is never dropped, which preserves its definition and grants.

    ``sql_types`` holds the column definitions for CREATE TABLE. Rows are replaced one full day at a time, keyed
    on the date column ``day``, which must not be null. The ``numPartitions`` option limits concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        options: Mapping[str, str],
        sql_types: Mapping[str, str],
        day: str,
    ):
        super().__init__(
            spark,
            name,
            schema,
            "jdbc",
            {"numPartitions": str(DEFAULT_CONNECTIONS), **options},
        )
        self.partitioning = by_day(day)
        self._sql_types = dict(sql_types)
        self._day = day

    def count(self) -> int:
        return int(self._ask("COUNT(*) AS row_count")[0]) if self.exists() else 0

    def _ask(self, aggregates: str) -> Row:
        """Push an aggregate query down to the database to avoid fetching the table's rows."""
        return self._open(query=f"SELECT {aggregates} FROM {self.name}").first()

    def _connect(self) -> closing[JavaObject]:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(
            {key: str(value) for key, value in self._options.items() if key != "url"}
        )
        return closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        )

    def _execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @cached_property
    def _quote(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString().strip()

    def _quoted(self, column: str) -> str:
        return f"{self._quote}{column}{self._quote}"

    def _columns(self) -> dict[str, str]:
        """Map each schema column to its quoted identifier in the existing table, matching case-insensitively."""
        target_columns = {
            name.lower(): name for name in self._open(dbtable=self.name).columns
        }
        return {
            name: self._quoted(target_columns.get(name.lower(), name))
            for name in self.schema.names
        }

    def _create(self, table_name: str, sql_types: Mapping[str, str]) -> None:
        column_defs = ", ".join(
            f"{self._quoted(column)} {sql_type}"
            for column, sql_type in sql_types.items()
        )
        self._execute(f"CREATE TABLE {table_name} ({column_defs})")

    def _load(self) -> DataFrame:
        date_column = self._columns()[self._day]
        min_date, max_date = self._ask(
            f"MIN({date_column}) AS first_day, MAX({date_column}) AS last_day"
        )
        partition_options = (
            {
                "partitionColumn": self._day,
                "lowerBound": min_date,
                "upperBound": max_date,
            }
            if min_date
            else {}
        )
        return self._open(dbtable=self.name, **partition_options).select(
            "*", self.partitioning.column()
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write ``rows`` to a temporary staging table and yield its name.

        The rows are materialized first so that a retried task writes the same row numbers.
        """
        staging_table = f"{self.name}_{uuid4().hex[:8]}"
        self._create(staging_table, {**self._sql_types, "row_no": "DECIMAL(19)"})
        try:
            with materialize(
                rows.withColumn("row_no", F.monotonically_increasing_id())
            ) as materialized:
                self._send(materialized.frame, staging_table, "append")
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _take_over(self, staging_table: str, *delete_statements: str) -> None:
        if not self.exists():
            self._create(self.name, self._sql_types)
        columns = self._columns()
        select_sql = f"SELECT {', '.join(map(self._quoted, columns))} FROM (SELECT DISTINCT * FROM {staging_table}) sent"
        self._execute(
            *delete_statements,
            f"INSERT INTO {self.name} ({', '.join(columns.values())}) {select_sql}",
        )

    def _save(self, rows: DataFrame, mode: str) -> None:
        if self.exists() and mode in ("error", "ignore"):
            if mode == "error":
                raise FileExistsError(f"the table {self.name} exists already")
            return
        delete_statements = [f"DELETE FROM {self.name}"] if mode == "overwrite" else []
        with self._staged(rows) as staging_table:
            self._take_over(staging_table, *delete_statements)

    def _replace(self, rows: DataFrame) -> None:
        if not self.exists():
            self._save(rows, "append")
            return
        with self._staged(rows) as staging_table:
            dates_sql = (
                f"SELECT DISTINCT {self._quoted(self._day)} FROM {staging_table}"
            )
            self._take_over(
                staging_table,
                f"DELETE FROM {self.name} WHERE {self._columns()[self._day]} IN ({dates_sql})",
            )
