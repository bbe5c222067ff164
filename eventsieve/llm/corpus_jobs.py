"""Jobs over a folder's corpus tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm import (
    byte_bpe,
    fill_in_middle,
    filter_audit,
    kneser_ney,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    repetition,
    warc,
)
from eventsieve.streaming.workspace import shared_root

SOURCE_WEIGHTS = (5, 2, 1)
CORPUS_SHARE = 1.5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one kept."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats within itself, and whether it passes."""
    return repetition.quality_report(documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: token count, and digests of both."""
    ranks = vocabulary()
    ids = documents(spark, data_dir).select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix to source weights takes."""
    plan = mixing.mix_plan(documents(spark, data_dir), SOURCE_WEIGHTS, CORPUS_SHARE)
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken")
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document, by kind and place."""
    found = documents(spark, data_dir).select("doc_id", personal_data.personal_data("text").alias("all"))
    found = found.withColumn("base", F.filter("all", lambda s: ~s["learned"]))
    counts = [
        F.size(F.filter("base", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"))


def fluency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How surprising every document is to a model of those labelled good."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1")
    return kneser_ney.judge(documents(spark, data_dir), trusted)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by a network that never saw the held-out ones."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    names, network = language_id.train(docs.filter(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", names, network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove, by language, in each order they could run in."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit(filter_audit.failure_cells(documents(spark, data_dir), labels), "ABCDE")


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for filling in its middle, and rebuilt from that."""
    made = documents(spark, data_dir).select("doc_id", fill_in_middle.arranged("text", "doc_id").alias("made"))
    return made.select(
        "doc_id",
        "made.n",
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("made.output", "made.form"), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record, read back from the archives it was written to."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = warc.write_archives(warc.page_captures(pages), f"{shared_root(spark)}/archives-{uuid.uuid4().hex}")
    records = warc.read_archives(archives, payloads=False).filter("record_type IS NULL OR record_type != 'warcinfo'")
    page = lambda record: F.substring_index(record, ":", -1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "problem",
    )
