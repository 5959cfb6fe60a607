"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Every document gets plain text measures.  Fixed base rules reject documents
that are too short or mostly repetition.  Each further measure has cutoffs from
lenient to strict, and one ladder tightens them measure by measure.  Three tenths of the
labels arrange the ladder: measures that catch bad documents and spare good ones come
first, since the first failure ends it.  The other labels, held out until then, decide how
far down the ladder the cutoffs of a stratum may go.  A rung
is allowed when an exact binomial test rules out, at the chosen confidence, that
its cutoffs together reject more than the tolerated share of good documents.  The
tests go down in fixed order and end with the first failure, so they need no
correction for the number of rungs; the error probability is divided by the number
of ladders tested.

A stratum whose labels cannot pass a test even if none is rejected is pooled with
all others like it, those without any labels included.  The guarantee then holds
for the pool as a whole.

Everything runs as DataFrame expressions; the tests are computed in SQL too.

Null texts have no words and fail the base rules.  Documents without a stratum
form one of their own.  Where even the pool has too few labels, only the base rules
apply.  Repeated rows are judged alike, null ids are kept, empty
tables give empty results, and other columns pass through ``accepted``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compclose.llm.storage import written

_SPACE = "[\\x20\\x09-\\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Risk:
    """What the thresholds guarantee, and the ladders they are chosen from.

    ``tolerance``: share of a stratum's (or the pool's) good documents that may be
    rejected by all chosen cutoffs together; ``error``: probability that this fails anywhere.
    """

    tolerance: float = 0.02
    error: float = 0.05
    ladders: dict[str, tuple[float, ...]] = field(default_factory=lambda: {
        "symbol_share": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05),
        "mean_word_chars": (40.0, 25.0, 18.0, 14.0, 12.0, 10.0),
        "repeat_share": (0.4, 0.3, 0.2, 0.1),
        "dup_line_share": (0.5, 0.3, 0.2, 0.1, 0.05),
    })


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of its texts in a struct column ``_m``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    bare = F.btrim(text, F.lit(_SPACES))
    step = docs.withColumn("_w", F.when(bare == "", F.array().cast("array<string>"))
                           .otherwise(F.split(bare, _SPACE)))
    step = step.withColumn("_l", lines).withColumn("_k", F.greatest(F.size("_w") - 2, F.lit(0)))
    # Three-word windows with their places, equal ones side by side.
    windows = F.arrays_zip(
        F.slice("_w", F.lit(1), F.col("_k")).alias("a"), F.slice("_w", F.lit(2), F.col("_k")).alias("b"),
        F.slice("_w", F.lit(3), F.col("_k")).alias("c"),
        F.when(F.col("_k") > 0, F.sequence(F.lit(1), F.col("_k"))).otherwise(F.array().cast("array<int>")).alias("i"),
    )
    step = step.withColumn("_s", F.sort_array(windows))
    pairs = F.arrays_zip(
        F.slice("_s", F.lit(1), F.greatest(F.size("_s") - 1, F.lit(0))).alias("x"),
        F.slice("_s", F.lit(2), F.greatest(F.size("_s") - 1, F.lit(0))).alias("y"),
    )
    step = step.withColumn("_e", F.filter(pairs, lambda p: (p.x.c == p.y.c) & (p.x.b == p.y.b) & (p.x.a == p.y.a)))
    places = F.sort_array(F.array_distinct(F.concat(
        F.transform("_e", lambda p: p.x.i), F.transform("_e", lambda p: p.y.i))))
    # Each window covers three words; count the words covered by any.
    repeated = F.aggregate(
        places, F.struct(F.lit(-9).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s.n + F.least(F.lit(3), i - s["last"])).alias("n")),
        lambda s: s.n)
    measures = F.struct(
        F.size("_w").cast("long").alias("n_words"),
        F.char_length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.size("_l").cast("long").alias("n_lines"),
    )
    return step.withColumn("_m", measures).drop("_w", "_l", "_k", "_s", "_e")


def shares() -> dict[str, Column]:
    """The measures that cutoffs apply to; higher is worse."""
    m = F.col("_m")
    return {
        "symbol_share": m.n_symbols / F.greatest(m.word_chars, F.lit(1)),
        "dup_line_share": m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)),
        "repeat_share": m.n_repeat_words / F.greatest(m.n_words, F.lit(1)),
        "mean_word_chars": m.word_chars / F.greatest(m.n_words, F.lit(1)),
    }


def base_failed() -> Column:
    m = F.col("_m")
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """log P(X <= k) for X binomial with ``n`` trials of probability ``p``, summed exactly."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))

    def add(state: Column, i: Column) -> Column:
        term = state.term + F.log((n - i + 1) / i) + odds
        top = F.greatest(term, state.total)
        total = top + F.log(F.exp(term - top) + F.exp(state.total - top))
        return F.struct(term.alias("term"), total.alias("total"))

    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda s: s.total)


def rungs(risk: Risk) -> list[dict[str, float]]:
    """The cutoffs in force at every rung: one measure after the other goes down its cutoffs."""
    out: list[dict[str, float]] = [{}]
    for name, cuts in risk.ladders.items():
        for cut in cuts:
            out.append(out[-1] | {name: cut})
    return out[1:]


def _arranges() -> Column:
    """Labelled documents that arrange the ladder and take no part in its tests."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 < 3, F.lit(False))


def arranged(labelled: DataFrame, risk: Risk) -> Risk:
    """``risk`` with its measures in the order in which they cost the fewest good documents per bad one caught.

    ``labelled``: ``_m`` and ``good`` of the documents that arrange the ladder.
    """
    over = {m: shares()[m] > cuts[-1] for m, cuts in risk.ladders.items() if cuts}
    counts = labelled.agg(*[F.count_if(over[m] & (F.col("good") == good)).alias(f"{m} {good}")
                            for m in over for good in (True, False)]).first()
    order = sorted(over, key=lambda m: (counts[f"{m} True"] / (counts[f"{m} False"] + 1), -counts[f"{m} False"]))
    return replace(risk, ladders={m: risk.ladders[m] for m in order})


def thresholds(measured: DataFrame, labels: DataFrame, risk: Risk) -> DataFrame:
    """Cutoffs per stratum with enough labels, and of the pool of all others (stratum null).

    ``measured``: doc_id, stratum and ``_m``; ``labels``: doc_id, quality (1 is
    good).  Cutoffs are null where none keeps the guarantee.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    labelled = measured.where(~base_failed()).join(marks, "doc_id")
    ladder = rungs(arranged(labelled.where(_arranges()), risk))
    over = F.array(*[
        F.struct(F.lit(i).alias("rung"), reduce(or_, [shares()[m] > cut for m, cut in cuts.items()]).alias("over"))
        for i, cuts in enumerate(ladder)
    ])
    counts = written(
        labelled.where(F.col("good") & ~_arranges()).select("stratum", F.inline(over))
        .groupBy("stratum", "rung")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("over").cast("long")).alias("k")), "quality-counts")
    # From the largest stratum on, as long as it could pass beside those before it and the pool.
    place = F.row_number().over(Window.orderBy(F.desc("n"), "stratum"))
    alone = counts.where("rung = 0").select("stratum", "n", place.alias("place")).where(
        F.col("n") * F.log(F.lit(1 - risk.tolerance)) <= F.log(F.lit(risk.error) / (F.col("place") + 1))
    ).select(F.col("stratum").alias("_alone"))
    tests = alone.agg((F.count(F.lit(1)) + 1).alias("tests"))
    failed = F.min(F.when(~F.col("passes"), F.col("rung")))
    cutoffs = F.array(*[F.struct(*[F.lit(cuts.get(m)).cast("double").alias(m) for m in risk.ladders])
                        for cuts in [{}, *ladder]])
    return (
        counts.join(F.broadcast(alone), F.col("stratum") == F.col("_alone"), "left")
        .groupBy(F.col("_alone").alias("stratum"), "rung").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .join(F.broadcast(tests))
        .withColumn("passes", log_binomial_cdf(F.col("k"), F.col("n"), risk.tolerance)
                    <= F.log(F.lit(risk.error) / F.col("tests")))
        .groupBy("stratum").agg(F.coalesce(failed, F.lit(len(ladder))).alias("allowed"))
        .select("stratum", F.element_at(cutoffs, F.col("allowed") + 1).alias("_c")).select("stratum", "_c.*")
    )


def _verdict(measured: DataFrame, cutoffs: DataFrame, risk: Risk) -> DataFrame:
    """``measured`` with base_failed and kept; ``cutoffs`` as from ``thresholds``.

    A stratum of its own takes hundreds of labelled good documents, so there are
    few and every task gets their cutoffs: no text moves for its stratum.
    """
    cutoffs = written(cutoffs, "quality-cutoffs")
    chosen = F.struct(*risk.ladders)
    own = cutoffs.where("stratum is not null").select(F.col("stratum").alias("_stratum"), chosen.alias("_own"))
    pool = cutoffs.where("stratum is null").agg(F.first(chosen).alias("_pool"))
    cut = F.when(F.col("_stratum").isNotNull(), F.col("_own")).otherwise(F.col("_pool"))
    over = reduce(or_, [F.coalesce(shares()[name] > cut[name], F.lit(False)) for name in risk.ladders])
    return (
        measured.join(F.broadcast(own), F.col("stratum") == F.col("_stratum"), "left").join(F.broadcast(pool))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~over)
    )


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Per row of ``docs``: doc_id, the measures, base_failed and kept."""
    rows = docs.select("doc_id", "text", _stratum(stratum).alias("stratum"))
    measured = written(with_measures(rows).select("doc_id", "stratum", "_m"), "quality-measures")
    return _verdict(measured, thresholds(measured, labels, risk), risk).select(
        "doc_id", *[F.col(f"_m.{m}").alias(m) for m in _MEASURES], "base_failed", "kept")


def accepted(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    whole = docs.select(F.struct("*").alias("_row"), "doc_id", "text", _stratum(stratum).alias("stratum"))
    # Written once: the measures cost far more than reading the texts again.
    measured = written(with_measures(whole).drop("text"), "measured-documents")
    return _verdict(measured, thresholds(measured, labels, risk), risk).where("kept").select("_row.*")
