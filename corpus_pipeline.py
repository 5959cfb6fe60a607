"""From raw documents to training sequences: filter, deduplicate and pack.

``run`` applies the stages in order.  Each stage's result is written as Parquet
to the session's shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from compclose.llm import jaccard, packing, quality, toxicity
from compclose.llm.jobs import word_bpe
from compclose.llm.storage import written
from compclose.sources.tables import table_path


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.accepted(docs, _labels(spark, data_dir))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    return toxicity.harmless(docs, _labels(spark, data_dir))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return jaccard.without_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.packed_documents(docs, word_bpe())


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near copies", one_of_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
