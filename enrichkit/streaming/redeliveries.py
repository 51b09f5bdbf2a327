"""Dropping redelivered records from a stream with one bit of state per offset.

Which offsets of a topic partition have been written is kept in bitmaps of
32,768 offsets each. A micro-batch writes its new records together with the
bitmaps of the ranges they lie in, so state grows with the ranges touched and
not with the records, and a restart finds exactly what is in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.streaming.commits import batch_name
from enrichkit.streaming.jobs import StreamOutputs

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
SEEN = "topic string, partition int, range long, bits binary"
RANGE = ["topic", "partition", "range"]


def is_set(bits: Column, position: Column) -> Column:
    """Whether a bitmap has the bit at ``position``."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0


def keep_first_deliveries(envelopes: DataFrame, outputs: StreamOutputs) -> StreamingQuery:
    """Write every record of a stream once, however often and in whichever batch it is delivered."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        store, name = outputs.store(batch.sparkSession), batch_name(batch, batch_id)
        if name in store.committed():
            return
        seen = store.read("seen", SEEN).groupBy(*RANGE).agg(F.bitmap_or_agg("bits").alias("bits"))
        once = batch.dropDuplicates(["topic", "partition", "offset"]).withColumn("range", F.bitmap_bucket_number("offset"))
        known = F.col("bits").isNotNull() & is_set(F.col("bits"), F.bitmap_bit_position("offset"))
        with store.attempt(name) as out:
            out.write("records", once.join(seen, RANGE, "left").where(~known).select(batch.columns))
            written = out.read("records", RECORDS).withColumn("range", F.bitmap_bucket_number("offset"))
            out.write("seen", written.groupBy(*RANGE).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")))

    return envelopes.writeStream.foreachBatch(keep).option("checkpointLocation", outputs.checkpoint).trigger(availableNow=True).start()
