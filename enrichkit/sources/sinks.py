"""The sink for published records on a live Kafka topic.

It appends with a checkpoint.  Published records carry ``key`` and
``value`` as bytes and the output ``topic``; input partition, timestamp and
headers are not forwarded, so output partitions and offsets are left to the
sink.  Delivery is at least once, as with Spark's Kafka sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_kafka(
    published: DataFrame,
    bootstrap_servers: str,
    checkpoint: str,
    topic: str | None = None,
    extra_options: dict[str, str] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append a stream of published records to a Kafka topic (needs Spark's Kafka connector).

    The records' own ``topic`` column routes them unless ``topic`` is given.
    Pass the source's brokers as ``bootstrap_servers`` to publish to the same
    cluster the job reads from.
    """
    writer = (
        published.select("key", "value", "topic").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    for k, v in (extra_options or {}).items():
        writer = writer.option(k, v)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start()
