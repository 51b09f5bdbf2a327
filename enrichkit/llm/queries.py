"""Each operator applied to the tables of a folder, with its results as ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.decontamination import contaminated_documents
from enrichkit.llm.personal_data import KINDS as PERSONAL_KINDS
from enrichkit.llm.personal_data import personal_data_spans, train_crf
from enrichkit.llm.personal_examples import labelled_sentences
from enrichkit.llm.pieces import decode_pieces, encode_pieces
from enrichkit.llm.pseudo_likelihood import pseudo_likelihoods, train_network
from enrichkit.llm.quality import quality_verdicts
from enrichkit.llm.repeats import remove_repeats
from enrichkit.llm.secret_scan import KIND_ORDER as SECRET_KINDS
from enrichkit.llm.secret_scan import secret_spans
from enrichkit.llm.simhash import simhash_components
from enrichkit.llm.token_alignment import aligned_documents
from enrichkit.llm.token_counts import token_counts
from enrichkit.llm.toxicity import MAX_ROWS, sampled, toxicity_scores, train_toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def span_text(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the class of near-duplicates it belongs to."""
    return simhash_components(table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, tokens, keys and random-looking strings in every document."""
    found = secret_spans(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind_no"] == SECRET_KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_text(F.col("known"), SECRET_KINDS), 256).alias("base_sha256"),
        span_text(F.concat("known", "random"), SECRET_KINDS).alias("spans"),
    )


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts of every document and whether the rules and its source keep it."""
    return quality_verdicts(table(spark, tables_dir, "documents"))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document under a lower-casing BPE with 49,000 ids."""
    return token_counts(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labelled ones.

    The model takes a bounded number of rows. They are drawn from the labels and sent to the texts, which stay in place.
    """
    documents = table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = train_toxicity(documents.select("doc_id", "text").join(F.broadcast(sampled(labels, MAX_ROWS)), "doc_id"))
    return toxicity_scores(documents, model).withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited, with the item and their similarity."""
    return contaminated_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, IP, card and phone numbers in every document."""
    documents = table(spark, tables_dir, "documents")
    found = personal_data_spans(documents, train_crf(*labelled_sentences()))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind_no"] == PERSONAL_KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in PERSONAL_KINDS],
        F.sha2(span_text(F.col("known"), PERSONAL_KINDS), 256).alias("base_sha256"),
        span_text(F.concat("known", "learnt"), PERSONAL_KINDS).alias("spans"),
    )


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every document's words fit their surroundings, by a network trained on all documents."""
    documents = table(spark, tables_dir, "documents")
    return pseudo_likelihoods(documents, train_network(documents))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(table(spark, tables_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier documents hold."""
    left = remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens under a byte-level vocabulary line up with its SentencePiece tokens."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return aligned_documents(table(spark, tables_dir, "documents"), *paths)
