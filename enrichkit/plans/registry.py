"""Reports over the schema registry: reader schemas, field changes, compatibility, registration.

Schemas are parsed with Spark's JSON functions, so these are ordinary
DataFrame jobs over the registry table; the only comparisons are between
consecutive versions of a subject (a join on field name), never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.plans.enrichment import OUTPUT_SCHEMA_FIELDS
from enrichkit.session import scratch_path
from enrichkit.sources.topic import read_registry
from enrichkit.streaming.registration import SchemaLog

_FIELD_LIST = "struct<fields:array<string>>"
_TYPE_ONLY = "struct<type:string>"
# Avro type promotions a reader may apply to a writer's value.
PROMOTABLE = [
    ("int", "long"),
    ("int", "float"),
    ("int", "double"),
    ("long", "float"),
    ("long", "double"),
    ("float", "double"),
    ("string", "bytes"),
    ("bytes", "string"),
]


def _type_json(raw: Column) -> Column:
    """A field type as compact JSON; Spark returns a bare primitive without quotes."""
    return F.when(raw.startswith("[") | raw.startswith("{"), F.regexp_replace(raw, r"\s+", "")).otherwise(
        F.concat(F.lit('"'), raw, F.lit('"'))
    )


def registry_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (subject, version, field) with its position, type JSON and default flag."""
    reg = read_registry(spark, tables_dir).dropDuplicates(["subject", "version"])
    parsed = reg.withColumn("_fields", F.from_json("schema", _FIELD_LIST)["fields"])
    exploded = parsed.select("subject", "version", "schema_id", F.posexplode_outer("_fields").alias("pos", "field_json"))
    return exploded.select(
        "subject",
        "version",
        "schema_id",
        "pos",
        F.get_json_object("field_json", "$.name").alias("field"),
        _type_json(F.from_json("field_json", _TYPE_ONLY)["type"]).alias("type_json"),
        F.array_contains(F.json_object_keys("field_json"), "default").alias("has_default"),
    )


def _nullable(type_json: Column) -> Column:
    branches = F.from_json(type_json, "array<string>")
    return type_json.startswith("[") & F.array_contains(branches, "null")


def latest_schema_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's highest version, its id, field names in order and nullable-field count."""
    fields = registry_fields(spark, tables_dir)
    per_version = fields.groupBy("subject", "version", "schema_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "field"))).alias("f"),
        F.sum(_nullable(F.col("type_json")).cast("int")).alias("nullable_fields"),
    )
    latest = per_version.groupBy("subject").agg(F.max_by(F.struct("version", "schema_id", "f", "nullable_fields"), "version").alias("r"))
    return latest.select(
        "subject",
        F.col("r.version").alias("version"),
        F.col("r.schema_id").alias("schema_id"),
        F.col("r.f.field").alias("fields"),
        F.col("r.nullable_fields").cast("int").alias("nullable_fields"),
    )


def _with_previous_version(fields: DataFrame) -> DataFrame:
    versions = fields.select("subject", "version").distinct()
    w = Window.partitionBy("subject").orderBy("version")
    return versions.withColumn("prev_version", F.lag("version").over(w))


def schema_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields added, removed or retyped between each version and the next lower one."""
    fields = registry_fields(spark, tables_dir)
    pairs = _with_previous_version(fields).where(F.col("prev_version").isNotNull())
    new = fields.alias("n")
    old = fields.alias("o")
    newer = pairs.join(new, ["subject", "version"]).select(
        "subject", "version", "prev_version", "field", F.col("type_json").alias("new_type"), "has_default"
    )
    older = pairs.join(
        old.withColumnRenamed("version", "prev_version"), ["subject", "prev_version"]
    ).select("subject", "version", "prev_version", "field", F.col("type_json").alias("old_type"))
    both = newer.join(older, ["subject", "version", "prev_version", "field"], "full")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("type_changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "subject",
        "version",
        "field",
        "change",
        "old_type",
        "new_type",
        F.coalesce(F.col("has_default"), F.lit(False)).alias("has_default"),
    )


def _branches(type_json: Column) -> Column:
    """Union branches of a type as JSON texts (one branch for a non-union)."""
    arr = F.from_json(type_json, "array<string>")
    return F.when(type_json.startswith("["), F.transform(arr, lambda b: _type_json(b))).otherwise(F.array(type_json))


def _promotable(writer: Column, reader: Column) -> Column:
    cond = writer == reader
    for w, r in PROMOTABLE:
        cond = cond | ((writer == F.lit(f'"{w}"')) & (reader == F.lit(f'"{r}"')))
    return cond


def readable(reader_type: Column, writer_type: Column) -> Column:
    """Whether a reader field type can read every value a writer type produces."""
    rb = _branches(reader_type)
    wb = _branches(writer_type)
    return F.forall(wb, lambda w: F.exists(rb, lambda r: _promotable(w, r)))


def schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each version can read records written under every earlier version of its subject.

    Per subject and field, a running scan over versions collects the types
    the field had before and how many earlier versions carried it; a reader
    field must read all those types, and must have a default if any earlier
    version lacked it.  One row per (subject, version) with the verdict and,
    when it fails, the fields at fault.
    """
    fields = registry_fields(spark, tables_dir)
    versions = fields.select("subject", "version", "schema_id").distinct()
    w_v = Window.partitionBy("subject").orderBy("version")
    versions = versions.withColumn("earlier_versions", F.row_number().over(w_v) - 1)
    w_f = Window.partitionBy("subject", "field").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    scanned = fields.withColumns(
        {
            "earlier_types": F.collect_set("type_json").over(w_f),
            "earlier_present": F.count(F.lit(1)).over(w_f),
        }
    ).join(versions.select("subject", "version", "earlier_versions"), ["subject", "version"])
    missing_somewhere = F.col("earlier_present") < F.col("earlier_versions")
    types_ok = F.forall(F.col("earlier_types"), lambda t: readable(F.col("type_json"), t))
    field_ok = types_ok & (~missing_somewhere | F.col("has_default"))
    per_version = scanned.groupBy("subject", "version").agg(
        F.bool_and(field_ok).alias("can_read_all_earlier"),
        F.sort_array(F.collect_list(F.when(~field_ok, F.col("field")))).alias("incompatible_fields"),
    )
    return versions.join(per_version, ["subject", "version"]).select(
        "subject",
        "version",
        "schema_id",
        F.col("earlier_versions").cast("int").alias("earlier_versions"),
        "can_read_all_earlier",
        "incompatible_fields",
    )


def register_output_schema(spark: SparkSession, tables_dir: str, subject: str = "title-enriched-value") -> DataFrame:
    """Look up the job's output schema under its subject, or register it there: version, id and whether it was added."""
    log = SchemaLog(read_registry(spark, tables_dir), scratch_path(spark, "register_output_schema"))
    found = log.register(subject, "Movie", OUTPUT_SCHEMA_FIELDS)
    return spark.createDataFrame([(subject, *found)], "subject string, version int, schema_id int, registered_new boolean")
