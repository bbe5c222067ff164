"""The corpus pipeline: raw documents to token ids ready for training.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept, with every text whole, however long.  An empty table gives an
empty result, and columns that a stage does not know pass through all but the
last.  ``run`` writes every stage's result as Parquet in the shared
folder and reads it back, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventsieve.llm import byte_bpe, corpus_jobs, mixing, near_duplicates, personal_data, repetition
from eventsieve.streaming.workspace import shared_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and do not mostly repeat themselves.

    Null and empty texts are too short, so they go.
    """
    return repetition.drop_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates.

    Of rows that share a doc_id one stays; rows without a doc_id all stay.
    Null and empty texts are nobody's duplicate.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind; a null text
    stays null."""
    return personal_data.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the source weights; a repeat is a row of its own.

    Texts without words are never drawn.  Documents without a source are a
    source of their own, and equal rows are drawn together.
    """
    plan = mixing.mix_plan(docs, corpus_jobs.SOURCE_WEIGHTS, corpus_jobs.CORPUS_SHARE)
    return mixing.mixed(docs, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every drawn document with its packed token ids instead of its text; a
    null or empty text has no ids."""
    return docs.select("doc_id", "lang", "source", byte_bpe.encode("text", corpus_jobs.vocabulary()).alias("token_ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the encoded ones."""
    root = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
