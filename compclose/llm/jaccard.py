"""Near-copy classes of documents: a parity-sketch join on word 5-gram sets.

Two documents link when the Jaccard similarity of their sets is at least 0.8.
Such sets of a and b shingles differ in at most (a + b) / 9 of them, and so in at
most a quarter of either.

*Sketch.*  The sketch of a set has as many segments as its size band asks for.
Every shingle is XOR-ed into one segment, so a shingle on one side only changes
one segment, and the number of differing segments bounds the symmetric
difference from below.

*Pigeonhole.*  A set with more segments of two or more shingles than a quarter
of its size therefore shares at least one of them, whole, with every partner:
these segments are the join keys.  A set with too few tries again with another
hash, beside its first keys, and after the last hash uses its shingles
themselves.  Two partners always meet at the first hash that is good enough for
one of them.

*Fewer keys.*  The surplus over the bound is the number of keys that partners
must share at least.  Keys that only one set has go first; then each set leaves
out as many of its most frequent keys as the surplus allows.  This removes the
keys that come from a passage many documents quote.

*Links.*  Every set is first compared with one other, the middle of the group it
shares keys with, and linked sets merge into a class.  Then every pair that still
shares a key across two classes is taken, unless the sizes or the distance of two
short bit sketches already rule it out, and compared in full.  No pair inside a
class needs a look, so a large group of near copies costs about one comparison per
member.  Equal sets are one node from the start.

Words are runs of anything but ASCII white space, A-Z lower-cased.  Texts of one
to four words have the whole sequence as their one shingle.  Null and empty texts
have none and link with nothing; neither do rows with a null id, whose class is
null.  Rows that repeat an id are answered once each.  An empty table gives an
empty result and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compclose.llm.storage import written

SHINGLE_WORDS = 5
#: Hashes tried before a set falls back to its single shingles.
HASHES = 15
#: Bits of the map that spares most texts without a possible partner a shuffle.
ID_BITS = 1 << 26

_U = np.uint64
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], _U)
_SEEDS = np.arange(1, HASHES + 2, dtype=_U) * _FACTORS[0]
_ROWS = "key bigint, set bigint, spare int, doc_id bigint"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _FACTORS[3]
    x = (x ^ (x >> _U(29))) * _FACTORS[4]
    return x ^ (x >> _U(32))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = text.lower().split()
    if len(words) < SHINGLE_WORDS:
        whole = [xxhash.xxh64_intdigest(b" ".join(words), len(words))] if words else []
        return np.array(whole, _U)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), _U, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    return np.unique(_mix(sum(hashes[i:i + n] * _FACTORS[i] for i in range(SHINGLE_WORDS))))


def set_id(hashes: np.ndarray) -> int:
    return int(np.int64(_U(xxhash.xxh64_intdigest(hashes.tobytes()))))


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """A 512-bit sketch in which every shingle flips one bit, as eight integers."""
    odd = np.bincount((hashes >> _U(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(join keys, keys that may be left out plus one), the latter per key.

    The lowest ten bits of a key name its size band and hash.
    """
    n = len(hashes)
    if n < 4:
        return np.empty(0, _U), np.empty(0, np.int32)
    keys, spare = [], []
    band = n.bit_length() - 3  # 4 to 7 shingles: 0, 8 to 15: 1, ...
    for b in (band, band + 1) if 5 * n // 4 >= 8 << band else (band,):
        segments = _U(round(2.83 * 2**b))
        for k in range(HASHES + 1):
            own = _mix(hashes + _SEEDS[k])
            if k < HASHES:
                own.sort()
                at = ((own >> _U(32)) * segments) >> _U(32)
                first = np.flatnonzero(np.diff(at, prepend=_U(2**63)))
                rich = np.diff(first, append=n) >= 2
                own = np.bitwise_xor.reduceat(own, first)[rich]
                own = _mix(own + at[first][rich] * _FACTORS[1])
            keys.append(own & ~_U(1023) | _U(b * 16 + k))
            surplus = len(own) - n // 4
            spare.append(np.full(len(own), max(surplus, 1), np.int32))
            if surplus > 0:
                break
    return np.concatenate(keys), np.concatenate(spare)


def _slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in small frames: hashes take several times the room of their texts."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows]


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document (spare: minus its set's size, less one) and per join key.

    A set's keys come once from each task, however many copies of it there are.
    """
    seen: set[int] = set()
    done = 0
    for batch in _slices(batches):
        docs, keys, sets, spares = [], [], [], []
        for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
            hashes = shingles(text)
            own = set_id(hashes)
            docs.append((None if pd.isna(doc_id) else int(doc_id), own, -len(hashes) - 1))
            if docs[-1][0] is not None and own not in seen:
                seen.add(own)
                key, spare = sketch_keys(hashes)
                keys.append(key)
                sets.append(np.full(len(key), own, np.int64))
                spares.append(spare)
        head = pd.DataFrame(docs, columns=["doc_id", "set", "spare"]).astype({"doc_id": "Int64"})
        # Any key spreads the document rows; their number in the task does.
        head["key"] = _mix(np.arange(done, done + len(head), dtype=_U)).view(np.int64)
        done += len(head)
        yield head[["key", "set", "spare", "doc_id"]]
        if keys:
            part = pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "set": np.concatenate(sets),
                                 "spare": np.concatenate(spares)})
            part["doc_id"] = pd.array([None], "Int64").repeat(len(part))
            yield part


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _slices(batches):
        hashes = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({"set": [set_id(h) for h in hashes], "hashes": [h.tobytes() for h in hashes],
                            "bits": [parity_bits(h).tolist() for h in hashes]})


@F.pandas_udf(T.BooleanType())
def similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether 100 * intersection >= 80 * union, for sorted hashes."""
    out = []
    for x, y in zip(a, b):
        both = np.concatenate([np.frombuffer(x, _U), np.frombuffer(y, _U)])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= 80 * (len(both) - common))
    return pd.Series(out, dtype=bool)


def _merged(links: DataFrame) -> DataFrame:
    """(label, root) for every label in ``links`` (a, b): the smallest label it reaches.

    Every label points at its smallest neighbour, pointers are followed to their
    ends, and links between different ends remain for the next turn.
    """
    roots = None
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("label"), F.least("a", "b").alias("root"))
        up = written(up, "pointers")
        while True:
            end = up.select(F.col("label").alias("root"), F.col("root").alias("_end"))
            jumped = written(up.join(end, "root").select("label", F.col("_end").alias("root"),
                                                         (F.col("_end") != F.col("root")).alias("moved")), "pointers")
            up = jumped.select("label", "root")
            if jumped.where("moved").isEmpty():
                break
        if roots is None:
            roots = up
        else:
            end = up.select(F.col("label").alias("root"), F.col("root").alias("_end"))
            roots = roots.join(end, "root", "left").select("label", F.coalesce("_end", "root").alias("root"))
        a, b = (up.select(F.col("label").alias(x), F.col("root").alias(f"_{x}")) for x in "ab")
        links = written(links.join(a, "a").join(b, "b").where("_a != _b")
                        .select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return written(roots, "roots")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The label pairs (a, b) of those ``pairs`` (x, y, a, b) whose sets are similar."""
    x = sets.select(F.col("set").alias("x"), F.col("hashes").alias("_x"))
    y = sets.select(F.col("set").alias("y"), F.col("hashes").alias("_y"))
    return written(pairs.join(x, "x").join(y, "y").where(similar("_x", "_y")).select("a", "b").distinct(), "links")


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    roots = _merged(links)
    return written(labels.join(roots, "label", "left").select(
        "set", F.coalesce("root", "label").alias("label")), "labels")


def _differing_bits() -> Column:
    """How many bits of the sketches ``p`` and ``q`` differ: no more than their sets' shingles do."""
    return reduce(add, [F.bit_count(F.col("p")[i].bitwiseXOR(F.col("q")[i])) for i in range(8)])


def _perhaps_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most rows whose doc_id is not in ``ids``, dropped in the scan.

    The ids set bits in a map of fixed size (8 MB at most).  It never loses an id
    of ``ids``; an exact join has to remove the others that it lets pass.  Spark looks the
    bits up itself, so a task that goes on to hash the texts needs one Python worker, not two.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    part, at = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = ids.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (at % 8).cast("int")) % 2 == 1
    return texts.where(F.col("doc_id").isNotNull()).join(
        F.broadcast(maps), (part == F.col("_part")) & is_set).select(texts.columns)


def _among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``texts`` whose doc_id is in ``ids``; few others are shuffled."""
    # Spark would move a semi join below the lookup in the map, and so shuffle every text.
    return _perhaps_among(texts, ids).join(ids.select("doc_id").distinct(), "doc_id")


def _classes(keys: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, label) of all ``nodes`` (set, size) after every link between sets that share keys."""
    labels = nodes.select("set", F.col("set").alias("label"))
    # The middle of a group of copies has the commonest keys and links with most of them.
    middle = F.max(F.struct("weight", "set")).over(Window.partitionBy("key"))["set"]
    pairs = (
        keys.select("set", middle.alias("middle")).where("set != middle")
        .groupBy("set", "middle").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("set").agg(F.max(F.struct("n", "middle"))["middle"].alias("y"))
        .select(F.col("set").alias("x"), "y", F.least("set", "y").alias("a"), F.greatest("set", "y").alias("b"))
    )
    links = _linked(pairs, sets)
    if not links.isEmpty():
        labels = _relabelled(labels, links)

    # Where classes share a key, all but the largest there are held against the others.
    # Members of one class never meet, so a large group costs one look per outsider.
    labelled = keys.select("key", "set").join(labels, "set")
    largest = (
        labelled.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "label"))["label"].alias("largest"), F.count(F.lit(1)).alias("classes"))
        .where("classes > 1").select("key", "largest")
    )
    rows = written(labelled.join(largest, "key").select(
        "key", "set", "label", (F.col("label") != F.col("largest")).alias("small")), "open-keys")
    rows = rows.join(sets.select("set", "bits"), "set").join(nodes.select("set", "size"), "set")
    one = rows.where("small").select("key", F.col("set").alias("x"), F.col("label").alias("a"),
                                     F.col("size").alias("m"), F.col("bits").alias("p"))
    two = rows.select("key", F.col("set").alias("y"), F.col("label").alias("b"), F.col("size").alias("n"),
                      F.col("bits").alias("q"), F.col("small").alias("both_small"))
    apart = (F.col("a") != F.col("b")) & (~F.col("both_small") | (F.col("a") < F.col("b")))
    close = apart & (100 * F.least("m", "n") >= 80 * F.greatest("m", "n")) \
        & (9 * _differing_bits() <= F.col("m") + F.col("n"))
    links = _linked(one.join(two, (one["key"] == two["key"]) & close).select("x", "y", "a", "b").distinct(), sets)
    return labels if links.isEmpty() else _relabelled(labels, links)


def _members(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, set, size and its class's first (doc_id, set)."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    by_key = Window.partitionBy("key")
    rows = written(
        texts.mapInPandas(_sketches, _ROWS)
        .withColumn("copies", F.count(F.lit(1)).over(by_key))
        .withColumn("shared", F.min("set").over(by_key) != F.max("set").over(by_key))
        .where("spare < 0 or shared").drop("shared")
        # Tasks with copies of one set each give its keys.
        .withColumn("nth", F.row_number().over(Window.partitionBy("key", "set").orderBy(F.desc("spare"))))
        .where("spare < 0 or nth = 1").drop("nth"), "sketches")
    members = rows.where("spare < 0").select("doc_id", "set", (-F.col("spare") - 1).alias("size"))

    # Each set drops its most frequent keys, one fewer than it must share.
    by_sketch = Window.partitionBy("set", "part").orderBy(F.desc("copies"), "key")
    keys = written(
        rows.where("spare > 0")
        .withColumn("part", F.col("key").bitwiseAND(1023))
        .withColumn("rank", F.row_number().over(by_sketch))
        .withColumn("weight", F.sum("copies").over(Window.partitionBy("set")))
        .where("rank >= spare").select("key", "set", "weight"), "keys")

    nodes = members.where("doc_id is not null and size > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    open_nodes = written(nodes.join(keys.select("set").distinct(), "set", "left_semi"), "nodes")
    sets = written(
        _among(texts, open_nodes).select("text")
        .mapInPandas(_sets, "set bigint, hashes binary, bits array<bigint>").dropDuplicates(["set"]), "sets")
    labels = _classes(keys, open_nodes, sets)

    label = F.coalesce("label", "set")
    classes = nodes.join(labels, "set", "left").select("set", "doc_id", label.alias("label"))
    first = classes.groupBy("label").agg(F.min(F.struct("doc_id", "set")).alias("first"))
    return members.join(classes.join(first, "label").select("set", "first"), "set", "left")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id."""
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce(F.col("first.doc_id"), "doc_id"))
    return _members(docs).select("doc_id", F.col("size").cast("bigint").alias("n_shingles"), own.alias("component_id"))


@F.pandas_udf(T.LongType())
def _set_of(texts: pd.Series) -> pd.Series:
    return pd.Series([set_id(shingles(t)) for t in texts], dtype="int64")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every class, of the smallest id; rows without an id or words stay."""
    # Packed up, the other columns cannot clash with those added here.
    return _one_of_each_class(docs.select("doc_id", "text", F.struct("*").alias("row"))).select("row.*")


def _one_of_each_class(docs: DataFrame) -> DataFrame:
    members = written(_members(docs).where("doc_id is not null"), "class-members")
    copy = F.coalesce((F.col("doc_id") != F.col("first.doc_id")) | (F.col("set") != F.col("first.set")), F.lit(False))
    repeated = written(members.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("n"))
                       .where("n > 1").select("_id"), "repeated-ids")
    copies = members.where(copy).select(F.col("doc_id").alias("_id"))
    if repeated.isEmpty():
        return docs.join(copies, F.col("doc_id") == F.col("_id"), "left_anti")
    # The id does not tell these rows apart; their texts' sets do.
    single = docs.join(copies.unionByName(repeated), F.col("doc_id") == F.col("_id"), "left_anti")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.join(repeated, F.col("doc_id") == F.col("_id"), "left_semi").withColumn("_set", _set_of(text))
    kept = members.where(~copy).select(
        F.col("doc_id").alias("_id"), F.col("set").alias("_kept"), F.col("size").alias("_size")).distinct()
    rows = rows.join(kept, (F.col("doc_id") == F.col("_id")) & (F.col("_set") == F.col("_kept")))
    one = rows.where("_size > 0").dropDuplicates(["_id", "_set"])
    return single.unionByName(one.select(docs.columns)).unionByName(rows.where("_size = 0").select(docs.columns))
