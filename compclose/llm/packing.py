"""Best-fit packing of token sequences by minimum bin slack.

Texts become token ids with an end id.  Only documents longer than a sequence
are cut.  Sequences are filled one after another: the longest piece left is
placed, and a subset-sum over the lengths still available, kept as the bits of
one integer, finds the fullest combination that fits beside it.  That
combination is removed, as often as the counts of its lengths allow, since it
stays the fullest until one of them runs out.

The plan needs the number of pieces per length only: at most one count per
possible length reaches the driver, however many documents there are.  Pieces
are then numbered within their length (in salted groups, so a length that holds
a third of all pieces is spread over tasks) and take their place in the plan.

Null texts count as empty; an empty document is one piece holding the end id.
Repeated rows are packed once each, null ids are kept, an empty table gives an
empty result and other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from compclose.llm.storage import written
from compclose.llm.word_tokens import word_encoder

#: Groups that the pieces of one length are numbered in.
SALTS = 256

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document's ids and end id, cut into pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(definition), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encoder.text_ids(text) + end
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield made.astype({"doc_id": "Int64"})
        encoder.forget_words()

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    return texts.mapInPandas(cut, _PIECES)


def fullest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``room``."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        left, part = min(counts[length], room // length), 1
        while left:  # the binary parts of the count: 1, 2, 4, ... and the rest
            take = min(part, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left, part = left - take, part * 2
        if reach >> room:
            break  # nothing is fuller than full
    total, fill = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            fill[length] = fill.get(length, 0) + take
            total -= length * take
    return fill


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of equal sequences, pieces of each length in one) until nothing is left."""
    left, plan = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        fill = fullest_fill({k: v for k, v in left.items() if v}, capacity - longest)
        left[longest] += 1
        fill[longest] = fill.get(longest, 0) + 1
        times = min(left[k] // n for k, n in fill.items())
        for k, n in fill.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
        plan.append((times, fill))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length``) its sequence_id and offset."""
    spark = pieces.sparkSession
    salted = pieces.withColumn(
        "_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    salted = written(salted, "token-pieces")
    # At most capacity * SALTS rows, whatever the input.
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(
        Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1))
    groups = written(groups.withColumn("_before", F.coalesce(before, F.lit(0))), "length-counts")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, used, first = [], dict.fromkeys(counts, 0), 0
    for times, fill in packing_plan(counts, capacity):
        offset = 0
        for length, each in sorted(fill.items(), reverse=True):
            start = used[length]
            used[length] = start + times * each
            slots.append((length, start, used[length], each, first, offset))
            offset += length * each
        first += times
    slots = spark.createDataFrame(
        slots, "length bigint, _from bigint, _to bigint, _each bigint, _first bigint, _offset bigint")

    in_group = F.row_number().over(
        Window.partitionBy("length", "_salt").orderBy("doc_id", "piece"))
    numbered = (
        salted.withColumn("_in_group", in_group)
        .join(F.broadcast(groups.select("length", "_salt", "_before")), ["length", "_salt"])
        .withColumn("_at", F.col("_before") + F.col("_in_group") - 1)
    )
    within = F.col("_at") - F.col("_from")
    return (
        numbered.join(F.broadcast(slots), "length")
        .where((F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to")))
        .withColumn("sequence_id", F.col("_first") + F.floor(within / F.col("_each")))
        .withColumn("offset", F.col("_offset") + within % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def packed_documents(docs: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """All of ``docs`` in as few sequences of at most ``capacity`` tokens as the method finds."""
    return pack(token_pieces(docs, definition, capacity), capacity)
