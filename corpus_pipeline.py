"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with the same columns; the last returns the
packed pieces. ``run`` writes each stage's result to shared storage before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.decontaminate import contamination
from genesieve.llm.language import without_language
from genesieve.llm.neardup import near_duplicates
from genesieve.llm.packing import pack_documents
from genesieve.llm.personal import masked
from genesieve.llm.storage import saved


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the ids in ``rejected``. These are written first, so that Spark knows how few they are."""
    return docs.join(saved(rejected.select("doc_id"), name), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return _without(docs, without_language(docs, docs), "no_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"), "near_duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a notable part repeats the benchmark."""
    found = contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"), "contaminated")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind; ``n_chars`` follows the new text."""
    return masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
