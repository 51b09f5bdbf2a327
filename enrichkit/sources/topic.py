"""Topic sources: a live Kafka topic or a Parquet archive of one, batch or stream.

Every reader declares its schema up front; nothing is inferred.  An archived
topic has the columns of Spark's Kafka source that the job uses, so the same
transforms run on a live topic, a streaming replay of an archive and a batch
backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of an archived topic, as Spark's Kafka source delivers them.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Fields of a record decoded to text by an upstream bridge.
FEED_VALUE_SCHEMA = StructType(
    [
        StructField(name, StringType(), True)
        for name in (
            "title",
            "cast",
            "country",
            "date_added",
            "release_year",
            "rating",
            "duration",
            "listed_in",
            "description",
            "producer",
        )
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("value", FEED_VALUE_SCHEMA, True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

REGISTRY_SCHEMA = StructType(
    [
        StructField("subject", StringType(), True),
        StructField("version", IntegerType(), True),
        StructField("schema_id", IntegerType(), True),
        StructField("schema", StringType(), True),
    ]
)

GROUP_OFFSETS_SCHEMA = StructType(
    [
        StructField("group_id", StringType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("next_offset", LongType(), True),
        StructField("committed_at", TimestampType(), True),
    ]
)


#: File streams ignore files older than this, counted from the newest; copied archives keep old times.
MAX_FILE_AGE = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_archive(
    spark: SparkSession,
    path: str,
    schema: StructType = ENVELOPE_SCHEMA,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an archived topic with a declared schema, as a batch or a stream.

    A stream over the archive starts from the earliest record on its first
    run and, on a restart with the same checkpoint, reads only files it has
    not yet committed.
    """
    if streaming:
        reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # a file stream watches a folder: watch the file's folder for that name only
            parent, name = path.rstrip("/").rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(parent)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a live Kafka topic (needs Spark's Kafka connector on the classpath).

    Starts at the earliest offset on a first run, as a fresh consumer group
    does; a restarted query resumes from its checkpoint.  ``starting_offsets``
    also takes Spark's per-partition JSON, which :func:`enrichkit.plans.offsets.starting_offsets_json`
    builds from a group's commits.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(f.name) for f in ENVELOPE_SCHEMA.fields])


def read_topic(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """The archived raw topic (``title_topic``) of a folder of tables."""
    return read_archive(spark, table_path(tables_dir, "title_topic"), ENVELOPE_SCHEMA, streaming)


def read_feed(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """The archived decoded feed (``title_feed``) of a folder of tables."""
    return read_archive(spark, table_path(tables_dir, "title_feed"), FEED_SCHEMA, streaming)


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema registry table of a folder of tables."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(table_path(tables_dir, "schema_registry"))


def read_group_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer-group commits of a folder of tables."""
    return spark.read.schema(GROUP_OFFSETS_SCHEMA).parquet(table_path(tables_dir, "group_offsets"))
