"""From raw documents to training ids: filter, deduplicate, decontaminate, redact, encode.

Each stage works on all that the one before it kept, written as Parquet and
read again, so a failed run loses one stage at most. All but the last return
the columns of ``documents``. Every row counts for itself, also when its id
is null or that of another row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.decontamination import contaminated_documents
from enrichkit.llm.personal_data import redact_personal_data, train_crf
from enrichkit.llm.personal_examples import labelled_sentences
from enrichkit.llm.pieces import encode_pieces
from enrichkit.llm.quality import quality_verdicts
from enrichkit.llm.simhash import simhash_components
from enrichkit.session import cut_lineage


KEY = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row, written so that all later reads agree on it."""
    return cut_lineage(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed-rows")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules or their source's record reject."""
    rows = keyed(docs)
    kept = quality_verdicts(rows, id_column=KEY).where("kept").select(F.col("doc_id").alias(KEY))
    return rows.join(kept, KEY, "left_semi").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: that with the smallest id, if any has one."""
    rows = keyed(docs)
    classes = simhash_components(rows, id_column=KEY).select(F.col("doc_id").alias(KEY), "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", KEY)
    first = rows.select(KEY, "doc_id").join(classes, KEY).groupBy("component_id").agg(F.min(rank).alias("first"))
    return rows.join(first.select(f"first.{KEY}"), KEY, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or edited."""
    benchmark, rows = spark.read.parquet(f"{tables_dir}/benchmark.parquet"), keyed(docs)
    leaks = contaminated_documents(rows, benchmark, id_column=KEY).select(F.col("doc_id").alias(KEY))
    return rows.join(leaks, KEY, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count characters anew."""
    clean = redact_personal_data(docs, train_crf(*labelled_sentences()))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), "corpus")
    return docs
