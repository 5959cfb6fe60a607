"""Importance resampling towards a target distribution, by hashed word n-grams.

Every run of one or two words is a feature, counted in the bucket its CRC-32 gives.
A bucket's gain is the scaled logarithm of its share among the target's features over
its share among all documents' features.  A document's weight is the mean gain of its
features, and its score adds noise drawn from its id, so that taking the highest scores
draws documents at random in proportion to their weight (the Gumbel trick).

Checksums are computed for many features at once: the distinct features of a few
megabytes of text are grouped by length into byte matrices, and a matrix is worked
through column by column, each step updating the checksums of all its rows.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
Null and empty texts have no words, no features and a weight of 0.  Repeated rows
are weighed and drawn one by one, a null id draws its noise from an empty one, an
empty table gives an empty result, an empty target weighs all features by the corpus
alone, and other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compclose.llm.storage import written

#: Bytes of text hashed together, unless one text has more.
PART_BYTES = 1 << 22
#: Longer features are too few of a length to fill a matrix and are hashed one by one.
MATRIX_BYTES = 64


@dataclass(frozen=True)
class Draw:
    """``percent`` of the documents with at least ``min_words`` words are drawn."""

    buckets: int = 10_000
    scale: int = 1_000
    percent: int = 25
    min_words: int = 20
    seed: int = 7


_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))
#: CRC-32 of one byte, for every state of the register's lowest byte.
_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _STEP = np.where(_STEP & 1, (_STEP >> 1) ^ np.uint32(0xEDB88320), _STEP >> 1)


def row_checksums(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a byte matrix."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = _STEP[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def _checksums(line: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the given pieces of ``line``, one matrix per length."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = [0, *(np.flatnonzero(np.diff(lengths[order])) + 1), len(order)]
    for a, b in zip(cuts, cuts[1:]):
        own = order[a:b]
        if not len(own):
            continue
        length = int(lengths[own[0]])
        if length <= MATRIX_BYTES:
            out[own] = row_checksums(np.lib.stride_tricks.sliding_window_view(line, length)[starts[own]])
        else:
            out[own] = [zlib.crc32(line[s:s + length]) for s in starts[own]]
    return out


def hashed_features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of every text, and the text and bucket of every feature."""
    words = [t.translate(_WORD_BYTES).split() for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    flat = list(chain.from_iterable(words))
    if not flat:
        return n_words, np.empty(0, np.int64), np.empty(0, np.int64)
    line = np.frombuffer(b" ".join(flat), np.uint8)
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    starts = np.cumsum(lengths + 1) - lengths - 1
    numbers = {word: i for i, word in enumerate(dict.fromkeys(flat))}
    word = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
    text = np.repeat(np.arange(len(texts)), n_words)
    first = np.flatnonzero(text[1:] == text[:-1])  # words that another one of their text follows
    keys = np.concatenate([word, (word[first] + 1) * len(numbers) + word[first + 1]])
    starts = np.concatenate([starts, starts[first]])
    lengths = np.concatenate([lengths, lengths[first] + 1 + lengths[first + 1]])
    _, where, which = np.unique(keys, return_index=True, return_inverse=True)
    bucket = _checksums(line, starts[where], lengths[where]) % buckets
    return n_words, np.concatenate([text, text[first]]), bucket.astype(np.int64)[which]


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        part = batch["text"].map(len).cumsum() // PART_BYTES
        for _, rows in batch.groupby(part.to_numpy(), sort=False):
            yield rows


def _text() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def feature_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts by bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for rows in _parts(batches):
            total += np.bincount(hashed_features(list(rows["text"]), buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    sums = docs.select(_text()).mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray, scale: int) -> np.ndarray:
    """Whole scaled logarithms of every bucket's smoothed share in ``target`` over that in ``corpus``."""
    size = len(corpus)
    of_corpus, of_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(scale * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def noise(doc_id: str, draw: Draw) -> Column:
    """Whole scaled Gumbel noise that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{draw.seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(F.lit(float(-draw.scale)) * F.log(-F.log(uniform)))


def resampled(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; ``rank`` is null if it is not drawn."""
    gains = bucket_gains(feature_counts(docs, draw.buckets), feature_counts(target, draw.buckets), draw.scale)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _parts(batches):
            n_words, text, bucket = hashed_features(list(rows["text"]), draw.buckets)
            n_features = np.maximum(2 * n_words - 1, 0)
            total = np.bincount(text, gains[bucket], len(rows)).astype(np.int64)
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "no_id": rows["no_id"].to_numpy(),
                                "n_words": n_words, "n_features": n_features,
                                "weight": total // np.maximum(n_features, 1)})

    doc_id = F.col("doc_id").cast("bigint")
    weighed = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("no_id"), _text()) \
        .mapInPandas(weigh, "doc_id bigint, no_id boolean, n_words bigint, n_features bigint, weight bigint") \
        .withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id")))
    scores = written(weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise("doc_id", draw)).alias("score"),
        (F.col("n_words") >= draw.min_words).alias("eligible")), "importance-scores")

    # Ranks without one global sort: whole scores take some ten thousand values at any
    # corpus size, and the noise leaves at most one document in a thousand to each.
    per_score = scores.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    better = per_score.select(F.col("score").alias("_score"), (
        F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("_better"))
    drawn = scores.where("eligible").count() * draw.percent // 100
    place = F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    rank = F.col("_better") + F.col("_place")
    return (
        scores.withColumn("_place", place)
        .join(F.broadcast(better), F.col("eligible") & (F.col("score") == F.col("_score")), "left")
        .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
    )
