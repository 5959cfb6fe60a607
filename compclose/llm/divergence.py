"""How the sources of each language differ in their words.

For every language the terms found in a few of its documents are kept.  Every source
then has a smoothed share per kept term, in whole billionths, and two sources differ by
the sum of the squared differences of their shares over the second one's share.  The
report names each source's distances to the others, and the terms that set it apart
from its language as a whole.

Words are counted inside the scan.  What is shuffled to count documents per term is the
term's 64-bit digest, not its text.  Text follows for the kept terms only, as the smallest
and the largest string of a digest: if they differ, terms share that digest and are counted
again one by one.  The report joins the text to the terms it lists.

Words are runs of ASCII letters and non-ASCII characters, A-Z lower-cased.  Null texts,
languages and sources count as empty ones; an empty language or source is one like any
other.  Repeated rows count as often as they occur, an empty table gives an empty result
and other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compclose.llm.storage import written

#: Terms that a task counts before it hands them on.
HELD_TERMS = 1 << 19
#: Bits of the map that spares most rare terms the shuffle.
MAP_BITS = 1 << 26
#: Shares are counted in billionths.
WHOLE = 1_000_000_000
#: Cells of the tables in which sources are compared.
_CELLS = 1 << 20

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Audit:
    """Terms in at least ``min_docs`` documents are kept; ``top`` terms are listed per source."""

    min_docs: int = 3
    top: int = 200
    digest_bits: int = 64


def _digests(terms: Iterable[bytes], bits: int) -> np.ndarray:
    return (np.array([xxhash.xxh64_intdigest(t) for t in terms], np.uint64) >> np.uint64(64 - bits)).view(np.int64)


def _digest_map(digests: DataFrame) -> np.ndarray:
    """A bit map of fixed size (8 MB) with the low bits of every digest set."""
    slot = F.col("digest").bitwiseAND(MAP_BITS - 1) + 1
    parts = digests.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        out[(row["part"] - 1) * len(own):row["part"] * len(own)] = own
    return out


def _document_counts(bits: int):
    """Documents of every term's digest by language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs: dict[str, Counter] = defaultdict(Counter)

        def frames() -> Iterator[pd.DataFrame]:
            for lang, counts in docs.items():
                if counts:
                    yield pd.DataFrame({"lang": lang, "digest": _digests(counts, bits), "docs": list(counts.values())})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                docs[lang].update(set(text.translate(_LETTERS).split()))
            if sum(map(len, docs.values())) >= HELD_TERMS:
                yield from frames()
                docs.clear()
        yield from frames()

    return count


def _term_counts(bits: int, frequent: Broadcast):
    """Occurrences and documents by language and source of terms whose digest is in the map ``frequent``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        docs: dict[tuple, Counter] = defaultdict(Counter)

        def frames() -> Iterator[pd.DataFrame]:
            for (lang, source), counts in uses.items():
                digests = _digests(counts, bits)
                slots = digests & (MAP_BITS - 1)
                kept = (frequent.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                terms = list(compress(counts, kept))
                if terms:
                    yield pd.DataFrame({
                        "lang": lang, "source": source, "digest": digests[kept],
                        "term": [t.decode("utf-8", "replace") for t in terms],
                        "n": [counts[t] for t in terms], "docs": [docs[lang, source][t] for t in terms]})

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                words = text.translate(_LETTERS).split()
                uses[lang, source].update(words)
                docs[lang, source].update(set(words))
            if sum(map(len, uses.values())) >= HELD_TERMS:
                yield from frames()
                uses.clear()
                docs.clear()
        yield from frames()

    return count


def kept_terms(docs: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """Every kept term with its uses by source; ``digest`` and ``nth`` tell the terms of a language apart."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frequent = written(
        texts.select("lang", "text").mapInPandas(
            _document_counts(audit.digest_bits), "lang string, digest bigint, docs bigint")
        .groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= audit.min_docs)
        .select("lang", "digest"), "frequent-digests")
    # The map lets a few others pass, which the join removes.
    shared_map = docs.sparkSession.sparkContext.broadcast(_digest_map(frequent))
    counted = texts.mapInPandas(_term_counts(audit.digest_bits, shared_map),
                                "lang string, source string, digest bigint, term string, n bigint, docs bigint")

    def by_term(rows: DataFrame, *split: str) -> DataFrame:
        keys = ["lang", "digest", *split]
        per_source = rows.groupBy(*keys, "source").agg(
            *[F.sum(c).alias(c) for c in ("n", "docs")], F.min("term").alias("least"), F.max("term").alias("greatest"))
        return per_source.groupBy(*keys).agg(
            F.sum("docs").alias("docs"), F.min("least").alias("term"), F.max("greatest").alias("greatest"),
            F.collect_list(F.struct("source", "n")).alias("sources"),
        ).where(F.col("docs") >= audit.min_docs).select(
            "lang", "digest", F.lit(0).alias("nth"), "term", "greatest", "sources")

    # A digest in too few documents cannot hide a term that is in enough.
    terms = written(by_term(counted.join(frequent, ["lang", "digest"], "left_semi")), "term-digests")
    shared = terms.where("term < greatest").select("lang", "digest")
    if not shared.isEmpty():
        apart = by_term(counted.join(shared, ["lang", "digest"], "left_semi").withColumn("split", F.col("term")), "split")
        place = F.row_number().over(Window.partitionBy("lang", "digest").orderBy("term"))
        terms = written(terms.where("term = greatest").unionByName(apart.withColumn("nth", place)), "terms")
    return terms.drop("greatest")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * (count + 1) / total), by long division so that no product overflows."""
    out, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + digits
    return out + 1


def _source_distances(terms: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """Sums of the terms' differences for every two sources of a language."""
    names = {lang: list(own) for lang, own in totals.items()}
    places = {lang: {s: i for i, s in enumerate(own)} for lang, own in names.items()}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                own, whole = places[lang], np.array(list(totals[lang].values()))
                total = sums.setdefault(lang, np.zeros((len(own), len(own)), np.int64))
                step = max(1, _CELLS // len(own))
                for a in range(0, len(rows), step):
                    part = rows.iloc[a:a + step]
                    counts = np.zeros((len(part), len(own)), np.int64)
                    row = np.repeat(np.arange(len(part)), part["names"].map(len))
                    counts[row, [own[s] for found in part["names"] for s in found]] = np.concatenate(list(part["counts"]))
                    p = shares(counts, whole)
                    for i in range(len(own)):
                        apart = p[:, i, None] - p
                        total[i] += (apart * apart // p).sum(axis=0)
        for lang, total in sums.items():
            for source, values in zip(names[lang], total):
                yield pd.DataFrame({"lang": lang, "source": source, "item": names[lang], "value": values})

    return terms.select("lang", F.col("sources.source").alias("names"), F.col("sources.n").alias("counts")).mapInPandas(
        compare, "lang string, source string, item string, value bigint")


def _share(count: str, total: str) -> Column:
    """``shares`` as a column expression."""
    return F.expr(f"1 + cast({WHOLE} as decimal(10,0)) * cast({count} + 1 as decimal(19,0)) "
                  f"div cast({total} as decimal(19,0))")


def audited(docs: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part 'pair' has a source's distance to every other source of its language, part 'term'
    the terms that it uses more than the language does, the most telling ones first.  The
    first part has a row for every two sources of a language, so the totals by source,
    which go to every task, are few next to the report.
    """
    terms = kept_terms(docs, audit)
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    used = terms.select("lang", F.explode("sources").alias("of")).groupBy("lang", "of.source").agg(F.sum("of.n").alias("n"))
    sizes = written(groups.join(used, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "kept")]), "source-sizes")
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in sizes.collect():
        totals[row["lang"]][row["source"]] = row["n"] + row["kept"]

    # Where a language keeps no terms, its sources are at no distance.
    apart = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang")
    pairs = (
        _source_distances(terms, dict(totals)).unionByName(apart.withColumn("value", F.lit(0).cast("bigint")))
        .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )

    of_lang = sizes.groupBy("lang").agg((F.sum("n") + F.max("kept")).alias("lang_total"))
    lang_n = F.aggregate("sources.n", F.lit(0).cast("bigint"), lambda total, n: total + n)
    telling = (
        terms.select("lang", "digest", "nth", lang_n.alias("lang_n"), F.explode("sources").alias("of"))
        .select("lang", "digest", "nth", "lang_n", "of.source", "of.n")
        .join(F.broadcast(sizes.select("lang", "source", (F.col("n") + F.col("kept")).alias("total"))), ["lang", "source"])
        .join(F.broadcast(of_lang), "lang")
        .withColumn("p", _share("n", "total")).withColumn("q", _share("lang_n", "lang_total")).where("p > q")
        .select("lang", "source", "digest", "nth", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    group = Window.partitionBy("lang", "source")
    # Terms level with the last listed one stay until their text decides.
    listed = telling.withColumn("rank", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("rank") <= audit.top)
    named = listed.drop("rank").join(terms.select("lang", "digest", "nth", F.col("term").alias("item")),
                                     ["lang", "digest", "nth"]).drop("digest", "nth")

    rank = F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", rank]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        named.withColumn("part", F.lit("term")).select(*columns).where(F.col("rank") <= audit.top))
