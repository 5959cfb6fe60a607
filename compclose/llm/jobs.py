"""One entry point per training-data job: ``job(spark, data_dir)`` over whole tables.

The tables are Parquet datasets ``<data_dir>/<name>.parquet``.  Tokenizer files
are read on the driver from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compclose.llm import (
    bpe,
    divergence,
    importance,
    jaccard,
    licenses,
    lm_scoring,
    packing,
    page_text,
    quality,
    topk,
    toxicity,
    unigram,
    warc,
)
from compclose.llm.word_tokens import tokenizer_path
from compclose.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_bpe() -> str:
    return Path(tokenizer_path(WORD_BPE)).read_text(encoding="utf-8")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products with all other vectors, for every twentieth id."""
    return topk.top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, from labels outside the held-out fifth."""
    return toxicity.scored(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens under a unigram vocabulary."""
    vocabulary = unigram.ranked_vocabulary(tokenizer_path(PIECES))
    return unigram.token_counts(_table(spark, data_dir, "documents"), vocabulary)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license phrases and notices."""
    return licenses.scanned(_table(spark, data_dir, "documents"))


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cross-entropy difference between labelled good text and the corpus."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return lm_scoring.scored(_table(spark, data_dir, "documents"), good)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and list the records read back from it."""
    return warc.archived(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.packed_documents(_table(spark, data_dir, "documents"), word_bpe())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures and whether it passes the quality rules."""
    return quality.judged(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and class of near copies."""
    return jaccard.near_copy_classes(_table(spark, data_dir, "documents"))


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and digests of its token ids and decoded text."""
    return bpe.encoding_digests(_table(spark, data_dir, "documents"), word_bpe())


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and their telling terms."""
    return divergence.audited(_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return importance.resampled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without what its site repeats around it."""
    return page_text.extracted(_table(spark, data_dir, "pages"))
