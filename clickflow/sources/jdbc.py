"""Relational tables as sinks of clicks, through Spark's JDBC writer.

:class:`RelationalTarget` appends rows to a table such as ``clicks(user, url)``.
When a JDBC URL is given it writes through JDBC, creating the table with
the database's own type for long text; otherwise it keeps the rows as a
Parquet table in a folder, for places without a database.

For streams, :meth:`RelationalTarget.append_batch` inserts every micro-batch
exactly once.  Executors write the batch's rows in parallel into a staging
table of that batch (overwritten if the batch runs again).  One database
transaction then copies the staged rows into the target and records the
job and batch id in a ledger table, unless the ledger already holds it.  A batch
replayed after a failure therefore either finds its id in the ledger or finds
nothing of it in the target.
"""

from __future__ import annotations

import hashlib
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickflow.streaming.batches import BatchTable

# Session setting naming the JDBC URL of the clicks database, if any.
JDBC_URL_KEY = "spark.clickflow.jdbc.url"


def append_jdbc(df: DataFrame, url: str, table: str,
                properties: Mapping[str, str] | None = None,
                column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``, creating it when missing."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


class RelationalTarget:
    """A table rows are appended to, over JDBC or as a Parquet folder."""

    def __init__(self, table: str, url: str | None = None, folder: str | None = None,
                 properties: Mapping[str, str] | None = None,
                 column_types: str | None = None):
        if not url and not folder:
            raise ValueError("name a JDBC URL or a folder for the table")
        self.table = table
        self.url = url
        self.properties = dict(properties or {})
        self.column_types = column_types
        self.folder = BatchTable(folder) if folder else None

    @classmethod
    def from_session(cls, spark: SparkSession, table: str, folder: str) -> "RelationalTarget":
        """Use the JDBC URL named in the session, else the folder."""
        url = spark.conf.get(JDBC_URL_KEY, None)
        return cls(table, url=url) if url else cls(table, folder=folder)

    def _ledger(self) -> str:
        return f"{self.table}_batches"

    def _connect(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def append(self, df: DataFrame) -> None:
        """Append all rows (a batch job); every call appends."""
        if self.folder is not None:
            committed = self.folder.commits(df.sparkSession)
            self.folder.write(df, max(committed, default=-1) + 1)
            return
        append_jdbc(df, self.url, self.table, self.properties, self.column_types)

    def stage_table(self, job: str, batch_id: int) -> str:
        """The staging table of one job's batch; jobs that share the target have their own."""
        return f"{self.table}_stage_{hashlib.sha256(job.encode()).hexdigest()[:12]}_{batch_id}"

    def append_batch(self, df: DataFrame, batch_id: int, job: str = "") -> None:
        """Append the rows of one micro-batch exactly once.

        Batch ids begin at 0 for every checkpoint, so ``job`` tells jobs apart.
        """
        if self.folder is not None:
            self.folder.write(df, batch_id)
            return
        spark = df.sparkSession
        stage = self.stage_table(job, batch_id)
        # Creates the target and the ledger on first use (no rows are written).
        append_jdbc(df.limit(0), self.url, self.table, self.properties, self.column_types)
        append_jdbc(spark.createDataFrame([], "job string, batch_id long"), self.url, self._ledger(),
                    self.properties)
        writer = df.write.mode("overwrite").option("batchsize", "10000")
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.jdbc(self.url, stage, properties=self.properties)
        dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        columns = ", ".join(dialect.quoteIdentifier(c) for c in df.columns)
        conn = self._connect(spark)
        try:
            conn.setAutoCommit(False)
            seen = conn.prepareStatement(f"SELECT 1 FROM {self._ledger()} WHERE job = ? AND batch_id = ?")
            seen.setString(1, job)
            seen.setLong(2, batch_id)
            if not seen.executeQuery().next():
                conn.createStatement().executeUpdate(
                    f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {stage}")
                mark = conn.prepareStatement(f"INSERT INTO {self._ledger()} (job, batch_id) VALUES (?, ?)")
                mark.setString(1, job)
                mark.setLong(2, batch_id)
                mark.executeUpdate()
            conn.commit()
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {stage}")
        finally:
            conn.close()

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows now in the table."""
        if self.folder is not None:
            return self.folder.read(spark)
        return spark.read.jdbc(self.url, self.table, properties=self.properties)
