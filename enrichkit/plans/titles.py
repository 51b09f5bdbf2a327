"""Reports on the current title catalogue and on how titles changed.

The catalogue is the latest accepted record of every key that is not deleted.
White space means tab to carriage return and space; everything else in a text
counts, unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.operators import enrich as ops
from enrichkit.plans.catalog import compact_latest_per_key, latest_per_key, state_digest, title_change_history
from enrichkit.session import cut_lineage
from enrichkit.sources.topic import read_feed

WHITE_SPACE = "\t\n\x0b\x0c\r "

MONTHS = [
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
]


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def list_entries(text: Column) -> Column:
    """The entries of a comma-separated list, trimmed, without empty and repeated ones."""
    entries = F.transform(F.split(text, ","), trimmed)
    return F.coalesce(F.array_distinct(F.filter(entries, lambda e: e != "")), F.array().cast("array<string>"))


def parsed_date(text: Column) -> Column:
    """The date in ``March 5, 2021`` or ``2021-03-05``; null for any other text or a date that doesn't exist."""
    text = trimmed(text)
    month, day, year = (F.regexp_extract(text, r"\A([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z", k) for k in (1, 2, 3))
    number = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month)
    written = F.concat_ws("-", year, number, day).try_cast("date")
    return F.coalesce(written, F.regexp_extract(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast("date"))


def parsed_count(text: Column, unit: str) -> Column:
    """N of a text that reads ``N unit``, if it fits an int."""
    return F.regexp_extract(trimmed(text), rf"\A([0-9]+) {unit}\z", 1).try_cast("int")


def typed_titles(catalogue: DataFrame) -> DataFrame:
    """The catalogue with lists, dates and numbers in place of the texts that hold them."""
    return catalogue.select(
        "key",
        "title",
        F.col("cast").alias("lead_cast"),
        list_entries(F.col("country")).alias("countries"),
        list_entries(F.col("listed_in")).alias("genres"),
        parsed_date(F.col("date_added")).alias("date_added"),
        F.nullif(F.col("release_year"), F.lit(0)).alias("release_year"),
        "rating",
        parsed_count(F.col("duration"), "min").alias("duration_minutes"),
        parsed_count(F.col("duration"), "Seasons?").alias("seasons"),
        "description",
    )


def typed_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalogue as a typed table for analysts, written once and read back."""
    return cut_lineage(typed_titles(compact_latest_per_key(spark, tables_dir)), "typed_catalogue")


def shared_titles(catalogue: DataFrame) -> DataFrame:
    """Titles and release years that two or more keys share; case and the amount of white space don't count."""
    title = F.btrim(F.regexp_replace(F.lower("title"), r"[\x09-\x0D\x20]+", " "), F.lit(" "))
    films = catalogue.select("key", title.alias("title"), "release_year").where((F.col("title") != "") & (F.col("release_year") != 0))
    keys = films.groupBy("title", "release_year").agg(F.array_sort(F.collect_set("key")).alias("keys"))
    return keys.where(F.size("keys") > 1)


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that the current catalogue holds under several keys, for editors to merge."""
    return shared_titles(compact_latest_per_key(spark, tables_dir))


def genre_shares(catalogue: DataFrame) -> DataFrame:
    """Titles per country and genre, and their share of the country's titles.

    Every title has one first row per country, whether it lists a genre or
    not; these rows, summed per genre beforehand, give the country's total.
    """
    by_country = catalogue.select(F.explode(list_entries(F.col("country"))).alias("country"), list_entries(F.col("listed_in")).alias("genres"))
    pairs = by_country.select("country", F.posexplode_outer("genres").alias("place", "genre"))
    first = (F.coalesce(F.col("place"), F.lit(0)) == 0).cast("long")
    counts = pairs.groupBy("country", "genre").agg(F.count(F.lit(1)).alias("titles"), F.sum(first).alias("firsts"))
    totals = counts.groupBy("country").agg(F.sum("firsts").alias("total"))
    return counts.where(F.col("genre").isNotNull()).join(totals, "country").select("country", "genre", "titles", (F.col("titles") / F.col("total")).alias("share"))


def genre_country_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current titles each country has in each genre, and their share of its titles."""
    return genre_shares(compact_latest_per_key(spark, tables_dir))


def key_revision_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and UTC day, the versions that began and how many different states they had."""
    day = F.date_from_unix_date(F.floor(F.unix_millis("valid_from") / F.lit(86_400_000)).cast("int"))
    states = title_change_history(spark, tables_dir).select("key", day.alias("day"), state_digest().alias("state"))
    return states.groupBy("key", "day").agg(F.count(F.lit(1)).alias("revisions"), F.count_distinct("state").alias("distinct_states"))


def field_changes(versions: DataFrame) -> DataFrame:
    """One row per field that differs between a version and the one before it.

    Only versions that have a predecessor are paired, with versions that have ended.
    """
    old = versions.where(~F.col("is_current")).select("key", (F.col("version") + 1).alias("version"), F.struct(*ops.RECORD_FIELDS).alias("old"))
    change = lambda f: F.struct(
        F.lit(f).alias("field"), F.col("old")[f].cast("string").alias("old_value"), F.col(f).cast("string").alias("new_value")
    )
    changes = F.filter(F.array(*[change(f) for f in ops.RECORD_FIELDS]), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    both = versions.where("version > 1").join(old, ["key", "version"])
    return both.select("key", "version", F.inline(changes), F.col("valid_from").alias("changed_at")).select(
        "key", "version", "field", "old_value", "new_value", "changed_at"
    )


def title_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which field of a title changed, when, and from what to what."""
    return field_changes(cut_lineage(title_change_history(spark, tables_dir), "title_versions"))


def compare_catalogues(topic: DataFrame, feed: DataFrame) -> DataFrame:
    """Per key of either catalogue, whether both hold it and which fields differ."""
    fields = F.struct(*ops.RECORD_FIELDS)
    left = topic.select("key", fields.alias("t"), F.col("source_timestamp").alias("topic_timestamp"))
    right = feed.select("key", fields.alias("f"), F.col("source_timestamp").alias("feed_timestamp"))
    differing = F.array_compact(F.array(*[F.when(~F.col("t")[f].eqNullSafe(F.col("f")[f]), F.lit(f)) for f in ops.RECORD_FIELDS]))
    in_both = F.col("t").isNotNull() & F.col("f").isNotNull()
    status = (
        F.when(F.col("f").isNull(), "only_topic").when(F.col("t").isNull(), "only_feed")
        .when(F.size("differing_fields") == 0, "same").otherwise("different")
    )
    joined = left.join(right, "key", "full_outer").withColumn("differing_fields", F.when(in_both, differing))
    return joined.select("key", status.alias("status"), "differing_fields", "topic_timestamp", "feed_timestamp")


def reconcile_catalogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's catalogue against the decoded feed's, title by title, before one is switched off."""
    feed = ops.enrich_feed_outcomes(read_feed(spark, tables_dir), keep=["partition", "offset", "timestamp"])
    feed = feed.where(F.col("key").isNotNull() & (F.col("reason").isNull() | (F.col("reason") == ops.NULL_RECORD)))
    latest = latest_per_key(feed.withColumn("is_delete", F.col("reason").isNotNull()))
    return compare_catalogues(compact_latest_per_key(spark, tables_dir), latest.where(~F.col("is_delete")))
