"""Cross-entropy difference between a target and a background language model.

Two bigram models are counted over all documents: one over the target ones, one
over all.  They share one vocabulary, the corpus's distinct words, and fall back on
one distribution over it, so a word that the smaller model has not seen does not
decide a score.  Every document's score is the mean over its words of the two
models' loss difference; low scores read like the target.

Every word and word pair has its own counts, under a 64-bit hash.  Texts are packed
into chunks.  A chunk sends each of its words and pairs once, in slices of the hash
range, and gets back how often they occur in other chunks.  Slices and chunks have
bounded sizes and grow in number with the corpus, and a word that occurs everywhere
is one entry per chunk.

Words are runs of anything but ASCII white space, A-Z lower-cased.  Null and
empty texts have no words and null scores.  Repeated rows score alike and count
as often as they occur, null ids never belong to the target, an empty table gives
an empty result and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compclose.llm.storage import written

#: Bytes of text in a chunk, unless one text has more.
CHUNK_BYTES = 1 << 22
#: Words of the corpus per slice of the hash range, and the fewest slices.
SLICE_WORDS, MIN_SLICES = 1 << 21, 512
#: Target ids up to this number go to every task, so that no text moves for them.
SHARED_IDS = 4_000_000

_U = np.uint64
_PAIR = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], _U)
_CHUNKS = "chunk bigint, ids binary, flags binary, texts binary, n_words bigint, n_target bigint"


@dataclass(frozen=True)
class Weights:
    """Interpolation weights of the pair and word models; the shared distribution has the rest."""

    pair: float = 0.5
    word: float = 0.45


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers by byte planes, which leaves the empty ones nearly free."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<i8")


def _chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of texts: one line per text, its words separated by spaces."""
    part, made = TaskContext.get().partitionId(), 0
    ids, flags, texts, n_words, size = [], [], [], [0, 0], 0

    def chunk() -> pd.DataFrame:
        return pd.DataFrame([(part << 32 | made, _packed(np.array(ids, np.int64)), bytes(flags),
                              zstandard.compress(b"\n".join(texts), 3), sum(n_words), n_words[1])],
                            columns=[c.split()[0] for c in _CHUNKS.split(", ")])

    for batch in batches:
        for doc_id, no_id, target, text in zip(batch["doc_id"], batch["no_id"], batch["target"], batch["text"]):
            words = text.lower().split()
            ids.append(doc_id)
            flags.append(2 * no_id + target)
            texts.append(b" ".join(words))
            n_words[int(target)] += len(words)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield chunk()
                made += 1
                ids, flags, texts, n_words, size = [], [], [], [0, 0], 0
    if ids:
        yield chunk()


class _Chunk:
    """A chunk's distinct keys, even for words and odd for pairs, and where its texts have them."""

    def __init__(self, texts: bytes, flags: bytes):
        hashes, lengths = [], []
        for text in zstandard.decompress(texts).split(b"\n"):
            words = text.split()
            lengths.append(len(words))
            hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), _U, len(words)))
        self.lengths = np.array(lengths)
        self.target = np.frombuffer(flags, np.uint8) & 1 == 1
        words = np.concatenate(hashes)
        #: The text of every word, and the words that end a pair.
        self.text = np.repeat(np.arange(len(lengths)), self.lengths)
        self.ends = np.flatnonzero(self.text[1:] == self.text[:-1]) + 1
        pairs = words[self.ends - 1] * _PAIR[0] + words[self.ends] * _PAIR[1]
        pairs = (pairs ^ (pairs >> _U(32))) * _PAIR[2]
        pairs ^= pairs >> _U(32)
        self.keys, self.at = np.unique(np.concatenate([words & ~_U(1), pairs | _U(1)]), return_inverse=True)
        #: The text of every occurrence: the words, then the pairs.
        self.of = np.concatenate([self.text, self.text[self.ends]])

    def counts(self) -> np.ndarray:
        """Occurrences of every key in all texts (0) and in the target ones (1)."""
        return np.stack([np.bincount(at, minlength=len(self.keys)) for at in (self.at, self.at[self.target[self.of]])])

    def own(self) -> np.ndarray:
        """How often each occurrence's key occurs in its own text."""
        _, at, n = np.unique(self.of * len(self.keys) + self.at, return_inverse=True, return_counts=True)
        return n[at]


def _sliced(slices: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, texts, flags in zip(batch["chunk"], batch["texts"], batch["flags"]):
                own = _Chunk(texts, flags)
                counts = own.counts()
                part = ((own.keys >> _U(32)) * _U(slices) >> _U(32)).astype(np.int64)
                cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
                yield pd.DataFrame(
                    [(chunk, part[a], _packed(np.diff(own.keys[a:b], prepend=_U(0)).view(np.int64)),
                      _packed(counts[:, a:b].reshape(-1))) for a, b in zip(cuts, cuts[1:])],
                    columns=["chunk", "slice", "keys", "counts"])

    return send


def _elsewhere(rows: pd.DataFrame) -> pd.DataFrame:
    """Per chunk of a slice its keys' counts in the other chunks; the first row has the number of words."""
    keys = [np.cumsum(_unpacked(k).view(_U), dtype=_U) for k in rows["keys"]]
    counts = np.concatenate([_unpacked(c).reshape(2, -1) for c in rows["counts"]], axis=1)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    others = -counts
    for model in (0, 1):
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, counts[model])
        others[model] += total[at]
    cuts = np.cumsum([0, *map(len, keys)])
    return pd.DataFrame({
        "chunk": rows["chunk"], "slice": rows["slice"],
        "others": [_packed(others[:, a:b].reshape(-1)) for a, b in zip(cuts, cuts[1:])],
        "vocabulary": [int((distinct & _U(1) == 0).sum()), *[0] * (len(rows) - 1)]})


def scored(docs: DataFrame, target_ids: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, both models' cross-entropies and their difference.

    ``target_ids``: doc_id of the documents that the target model learns from.
    No text is scored by its own words: its counts are taken out of both models first.
    """
    ids = target_ids.where("doc_id is not null").select(F.col("doc_id").alias("_target")).distinct()
    if ids.count() <= SHARED_IDS:
        ids = F.broadcast(ids)
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_target"), "left").select(
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("no_id"),
        F.col("_target").isNotNull().alias("target"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chunks = written(texts.mapInPandas(_chunked, _CHUNKS), "text-chunks")
    totals = [n or 0 for n in chunks.agg(F.sum("n_words"), F.sum("n_target")).first()]
    slices = max(MIN_SLICES, totals[0] // SLICE_WORDS)
    others = written(
        chunks.select("chunk", "texts", "flags")
        .mapInPandas(_sliced(slices), "chunk bigint, slice bigint, keys binary, counts binary")
        .groupBy("slice").applyInPandas(_elsewhere, "chunk bigint, slice bigint, others binary, vocabulary bigint"),
        "counts-elsewhere")
    vocabulary = others.agg(F.sum("vocabulary")).first()[0] or 0

    def score(chunk: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        own = _Chunk(row["texts"], row["flags"])
        counts = own.counts()
        if len(others):
            counts += np.concatenate([_unpacked(x).reshape(2, -1) for x in others.sort_values("slice")["others"]], axis=1)
        n, in_text = len(own.text), own.own()
        lengths = own.lengths[own.text]
        base = (counts[0][own.at[:n]] - in_text[:n] + 1) / (totals[0] - lengths + vocabulary)
        out = {"n_words": own.lengths}
        for model, name in ((1, "target_entropy"), (0, "background_entropy")):
            inside = own.target[own.of] if model else np.ones(len(own.of), bool)
            seen = counts[model][own.at] - in_text * inside
            single, double = seen[:n], seen[n:]
            p = (1 - weights.pair - weights.word) * base \
                + weights.word * single / np.maximum(totals[model] - lengths * inside[:n], 1)
            p[own.ends] += weights.pair * double / np.maximum(single[own.ends - 1], 1)
            loss = np.bincount(own.text, -np.log2(p), len(own.lengths)) / np.maximum(own.lengths, 1)
            out[name] = pd.array(loss, "Float64")
            out[name][own.lengths == 0] = pd.NA
        no_id = np.frombuffer(row["flags"], np.uint8) & 2 == 2
        return pd.DataFrame({"doc_id": pd.arrays.IntegerArray(_unpacked(row["ids"]).astype(np.int64), no_id)} | out)

    return (
        chunks.select("chunk", "ids", "flags", "texts").groupBy("chunk")
        .cogroup(others.select("chunk", "slice", "others").groupBy("chunk"))
        .applyInPandas(score, "doc_id bigint, n_words bigint, target_entropy double, background_entropy double")
        .withColumn("entropy_difference", F.col("target_entropy") - F.col("background_entropy"))
    )
