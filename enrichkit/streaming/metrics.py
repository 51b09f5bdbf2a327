"""Counts that a stream observes, stored for every micro-batch."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from enrichkit.streaming.commits import SharedFolder


class ObservedCounts(StreamingQueryListener):
    """Stores the counts that queries observe under ``name``, one small file per micro-batch.

    Add it with ``spark.streams.addListener``. Spark reports a batch after it
    is committed, so nothing is counted twice; a file that exists stays.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self._name, self._path = name, path
        self._folder = SharedFolder(spark, path)

    def onQueryStarted(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None: ...

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        row = progress.observedMetrics.get(self._name)
        if row is not None:
            counts = {"query": str(progress.id), "batch_id": progress.batchId, **row.asDict()}
            self._folder.create(f"{progress.id}-{progress.batchId:012d}.json", json.dumps(counts))

    def wait_for(self, query: StreamingQuery, seconds: float = 60) -> None:
        """Spark reports batches a little later than it ends them; wait for the last one."""
        last = query.lastProgress
        until = time.monotonic() + seconds
        while last and last.observedMetrics and f"{last.id}-{last.batchId:012d}.json" not in self._folder.names():
            if time.monotonic() > until:
                raise TimeoutError("the stream's last batch was not reported")
            time.sleep(0.1)


def stored_counts(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """``query, batch_id`` and the named counts of every micro-batch."""
    schema = ", ".join(["query string", "batch_id long", *[f"{n} long" for n in names]])
    return spark.read.schema(schema).json(path)
