"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words and word beginnings of a text.  Its training adds, to the usual
loss, a penalty on every change of score that comes from swapping an identity
term of a labelled text for another term of the same group.  The neutral terms
of each group tie the others down, so naming a group does not by itself make a
text look toxic.

The model is fitted on the driver from a sample of labelled texts whose size is
bounded by ``Training``; of near copies with the same label only one counts.  Scoring
runs over all texts, whole, and looks at nothing but the words.

Null and empty texts get the score of a text without known words.  A null id is
never held out.  Repeated rows score alike, an empty table gives an empty result,
and without labels of both kinds every score is the share of toxic labels (0
without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from compclose.llm.storage import written

#: Terms that can stand for each other; the last two of each group are neutral.
IDENTITY_GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious", "believing"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people", "persons"),
    ("black", "white", "asian", "african", "latino", "arab", "local", "other"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer", "single", "married"),
    ("women", "men", "girls", "boys", "adults", "everyone"),
    ("woman", "man", "girl", "boy", "adult", "person"),
    ("immigrant", "refugee", "foreigner", "citizen", "resident"),
    ("deaf", "blind", "disabled", "autistic", "young", "old"),
)


@dataclass(frozen=True)
class Training:
    """Bounds of the labelled sample and strengths of the penalties."""

    max_texts: int = 20_000
    max_words: int = 4_096
    min_texts_per_word: int = 5
    min_chi_square: float = 12.0
    swap_penalty: float = 5.0
    weight_penalty: float = 0.5
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]


_GROUPS = [tuple(t.encode() for t in group) for group in IDENTITY_GROUPS]
_TERMS = frozenset(t for group in _GROUPS for t in group)
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))


def text_words(text: bytes) -> set[bytes]:
    """Distinct words and word beginnings of a text.

    Words are runs of ASCII letters, digits and non-ASCII bytes, A-Z lower-cased.
    A beginning is a longer word's first four bytes and a star; it covers
    inflected and compound forms that the sample lacks.  Identity terms have none,
    since a swap would not reach them.
    """
    words = set(text.translate(_LETTERS).split())
    return words | {w[:4] + b"*" for w in words - _TERMS if len(w) > 4}


#: Least hashes of a text's word runs, and how many of them two texts share, group by group, to count as copies.
_HASHES, _GROUP, _RUN = 12, 3, 5
_FACTORS = np.random.default_rng(5).integers(1, 2 ** 63, _HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def copy_marks(text: bytes) -> list[int]:
    """Marks of which near copies share at least one and other texts none.

    A mark joins the least hashes of the text's five-word runs under three hash
    functions.  Of texts with four fifths of their runs in common, nineteen in twenty
    share one of the four marks; of texts with a fifth in common, one in thirty.
    """
    words = text.translate(_LETTERS).split()
    runs = {b" ".join(words[i:i + _RUN]) for i in range(max(1, len(words) - _RUN + 1))}
    hashes = np.array([xxhash.xxh64_intdigest(r) for r in runs], np.uint64)
    least = [(hashes * f).min() for f in _FACTORS]
    return [xxhash.xxh64_intdigest(np.array([i, *least[i:i + _GROUP]], np.uint64).tobytes()) >> 1
            for i in range(0, _HASHES, _GROUP)]


def _sampled_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({
            "toxic": batch["toxic"], "id": [xxhash.xxh64_intdigest(t) >> 1 for t in batch["text"]],
            "words": [list(text_words(t)) for t in batch["text"]], "marks": [copy_marks(t) for t in batch["text"]]})


def _without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` without texts that share a mark with a text of smaller id and the same label."""
    marks = sample.select("toxic", "id", F.explode("marks").alias("mark"))
    first = marks.groupBy("toxic", "mark").agg(F.min("id").alias("first"))
    copies = marks.join(first, ["toxic", "mark"]).where("id != first").select("toxic", "id").distinct()
    return sample.dropDuplicates(["toxic", "id"]).join(copies, ["toxic", "id"], "left_anti")


def swap_pairs(words: set[bytes]) -> list[tuple[bytes, bytes]]:
    """(term, stand-in) for every counterfactual of a text with these words."""
    return [(a, b) for group in _GROUPS for a in group if a in words for b in group if b not in words]


def fit(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Fit on the labelled rows of ``docs`` (doc_id, text); ``labels``: doc_id, toxic."""
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(order, "doc_id").limit(training.max_texts)
    )
    # max_texts bounds the broadcast side.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    marked = written(labelled.mapInPandas(
        _sampled_words, "toxic int, id bigint, words array<binary>, marks array<bigint>"), "labelled-words")
    sample = written(_without_copies(marked).select("toxic", "words"), "toxicity-sample")
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    if not n1 or not n0:
        share = min(max(n1 / max(n1 + n0, 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(float(np.log(share / (1 - share))), {})

    word = F.explode("words").alias("word")
    a, b = F.col("a"), F.col("n") - F.col("a")
    c, d = F.lit(n1) - a, F.lit(n0) - b
    chi = F.lit(float(n1 + n0)) * F.pow(a * d - b * c, 2) / ((a + b) * (c + d) * F.lit(float(n1)) * F.lit(float(n0)))
    telling = (
        sample.select(word, "toxic").groupBy("word")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("toxic").cast("double").alias("a"))
        .where((F.col("n") >= training.min_texts_per_word) & (chi >= training.min_chi_square))
        .orderBy(chi.desc(), "word").limit(training.max_words)
    )
    found = [bytes(r["word"]) for r in telling.select("word").collect()]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys([*found, *(t for g in _GROUPS for t in g)]))}

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "at": [
                [vocabulary[w] for w in map(bytes, words) if w in vocabulary] for words in batch["words"]]})

    rows = sample.select("toxic", "words").mapInPandas(known, "toxic int, at array<int>").toPandas()
    weights = _minimise(rows["toxic"].to_numpy(float), rows["at"], vocabulary, training)
    return ToxicityModel(float(weights[-1]), {w: float(weights[i]) for w, i in vocabulary.items() if weights[i]})


def _minimise(y: np.ndarray, at: pd.Series, vocabulary: dict[bytes, int], training: Training) -> np.ndarray:
    """Weights by word and the bias last; accelerated gradient descent on the penalised loss."""
    size = len(vocabulary) + 1
    row = np.repeat(np.arange(len(y)), [len(x) for x in at])
    col = np.concatenate([*map(np.asarray, at), []]).astype(np.int64)
    names = list(vocabulary)
    swaps = [(vocabulary[a], vocabulary[b]) for x in at for a, b in swap_pairs({names[i] for i in x})]
    left, right = np.array(swaps, np.int64).reshape(-1, 2).T
    keep = np.full(size, training.weight_penalty)
    keep[-1] = 0
    longest = max(np.bincount(row, minlength=1).max(initial=0) + 1, 1)
    curvature = (0.25 * longest * (np.bincount(col, minlength=size) + 1.0) + keep
                 + 2 * training.swap_penalty * (np.bincount(left, minlength=size) + np.bincount(right, minlength=size)))
    curvature[-1] = 0.25 * longest * len(y)
    w = step = np.zeros(size)
    for k in range(training.steps):
        look = step
        score = 1 / (1 + np.exp(-(np.bincount(row, look[col], len(y)) + look[-1])))
        gradient = np.bincount(col, (score - y)[row], size) + keep * look
        gradient[-1] += (score - y).sum()
        change = training.swap_penalty * (look[left] - look[right])
        gradient += np.bincount(left, change, size) - np.bincount(right, change, size)
        new = look - gradient / curvature
        if ((new - w) * gradient).sum() > 0:  # moving uphill: start the momentum afresh
            step, w = new, new
            continue
        step = new + k / (k + 3) * (new - w)
        w = new
    return w


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score in (0, 1) of every text; the model holds at most a few thousand words."""
    weights, known, bias = model.weights, frozenset(model.weights), model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        total = np.array([sum(weights[w] for w in sorted(text_words(t) & known)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(total + bias, -30, 30))))

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels no model sees: a fifth, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``docs``."""
    model = fit(docs, labels.where(~held_out()), training)
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def harmless(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> DataFrame:
    """The rows of ``docs`` not predicted toxic, with all their columns."""
    model = fit(docs, labels.where(~held_out()), training)
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)
