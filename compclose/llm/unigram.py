"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a word.
Dynamic programming over the word's characters then carries the best score and
the number of pieces that reach it.  The rules are those of the tokenizers
library's Unigram model behind its Metaspace splitter: a word starts with the
space mark, of equal scores the longer last piece wins, a character that no
piece covers costs ten below the worst piece, and such a character counts as
many pieces as it has bytes.

Each worker remembers the counts of words it has seen.  Null and empty texts have
no tokens, repeated rows and null ids keep their own output row, an empty table
gives an empty result and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
REMEMBERED_WORDS = 1_000_000
_UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The text pieces of a sentencepiece model with log-probabilities from their rank.

    The model lists pieces by falling frequency; Zipf's law turns ranks into
    probabilities.  Control, byte and space-run pieces are left out.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in map(model.id_to_piece, ids) if SPACE not in p[1:]]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return [(p, -math.log(r) - total) for r, p in enumerate(pieces, 1)]


class PieceCounter:
    """``count(text)``: how many pieces the best segmentation of a text has."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        worst = 0.0
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
            worst = min(worst, score)
        self.automaton.make_automaton()
        self.unknown = worst - _UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        n = len(word)
        best, count = [0.0] + [None] * n, [0] * (n + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        single = [False] * (n + 1)
        for last, (size, score) in self.automaton.iter(word):
            ends[last + 1].append((size, score))
            single[last + 1] |= size == 1
        for end in range(1, n + 1):
            # Longest piece first: an equal score later does not replace it.
            for size, score in sorted(ends[end], reverse=True):
                total = best[end - size] + score
                if best[end] is None or total > best[end]:
                    best[end], count[end] = total, count[end - size] + 1
            if not single[end]:
                total = best[end - 1] + self.unknown
                if best[end] is None or total > best[end]:
                    best[end] = total
                    count[end] = count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
        return count[n]

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]  # a leading space is the first word's own mark
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        total = 0
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.word(SPACE + word)
                if len(word) < 64:
                    known[word] = n
            total += n
        return total


_counters: dict[int, PieceCounter] = {}


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """doc_id and n_tokens of every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = hash(tuple(vocabulary))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if name not in _counters:
            _counters.clear()
            _counters[name] = PieceCounter(shared.value)
        for texts in batches:
            yield texts.map(_counters[name].count).astype("int64")

    counted = F.pandas_udf(count, "bigint")
    return docs.select("doc_id", counted(F.coalesce("text", F.lit(""))).alias("n_tokens"))
