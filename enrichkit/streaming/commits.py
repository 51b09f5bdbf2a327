"""Tables written by micro-batches, each batch visible whole or not at all.

A batch may write several tables. Each goes into a folder of that attempt, and
when all are written one empty file is created that names batch and attempt.
Readers take named attempts only. Creating a file is a single step on every
file system that Spark writes to, so a job stopped halfway through a batch
leaves nothing to see, and the attempt that repeats the batch completes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SharedFolder:
    """Small files in a folder that all drivers of a job can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Names in the folder, in order; none if it doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(self._path))

    def create(self, name: str, text: str = "") -> bool:
        """Create a file, unless there is one of that name already."""
        path = self._jvm.org.apache.hadoop.fs.Path(self._path, name)
        if self._fs.exists(path):
            return False
        try:
            out = self._fs.create(path, False)
        except Exception as e:
            if "AlreadyExists" in str(e) or "already exists" in str(e):  # another job was faster
                return False
            raise
        out.write(bytearray(text.encode()))
        out.close()
        return True


class Attempt:
    """One try at writing the tables of a batch."""

    def __init__(self, root: str, batch: str, spark: SparkSession):
        self._root, self._batch, self._spark = root, batch, spark
        self.name = f"try-{uuid.uuid4().hex}"

    def _folder(self, table: str) -> str:
        return f"{self._root}/{table}/batch={self._batch}/attempt={self.name}"

    def write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        rows.write.partitionBy(*partition_by).parquet(self._folder(table))

    def read(self, table: str, schema: str) -> DataFrame:
        """What this attempt has written to a table."""
        return self._spark.read.schema(schema).parquet(self._folder(table))


class BatchStore:
    """The tables of a job's batches under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._marks = SharedFolder(spark, f"{self._root}/_committed")

    def committed(self) -> dict[str, str]:
        """The complete batches, each with the attempt that counts."""
        found: dict[str, str] = {}
        for name in self._marks.names():
            batch, attempt = name.rsplit(".", 1)
            found.setdefault(batch, attempt)
        return found

    @contextmanager
    def attempt(self, batch: str) -> Iterator[Attempt]:
        """Write a batch's tables; they appear together when the block ends without an error."""
        attempt = Attempt(self._root, batch, self._spark)
        yield attempt
        self._marks.create(f"{batch}.{attempt.name}")

    def read(self, table: str, schema: str, places: bool = False) -> DataFrame:
        """A table's rows from all complete batches, with the batch's name.

        ``places`` adds the file and the row in it, which together with the
        batch give the order in which the rows were written.
        """
        attempts = list(self.committed().values())
        if not attempts or table not in SharedFolder(self._spark, self._root).names():
            more = ", file string, row long" if places else ""
            return self._spark.createDataFrame([], f"{schema}, batch string{more}")
        rows = self._spark.read.schema(f"{schema}, batch string, attempt string").parquet(f"{self._root}/{table}")
        if places:
            rows = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
        return rows.where(F.col("attempt").isin(attempts)).drop("attempt")


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that a restart on the same checkpoint gives again, and no other job does."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query or 'batch'}-{batch_id:012d}"
