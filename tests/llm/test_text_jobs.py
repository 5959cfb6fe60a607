"""Text operators against brute force on small rows, odd ones included."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from compclose.llm import bpe, jaccard, licenses, lm_scoring, packing, quality, toxicity, unigram
from compclose.llm.jobs import word_bpe

SCHEMA = "doc_id long, text string, lang string, stratum string, label string, size int"


def _texts() -> list[tuple]:
    """Made-up texts: plain ones, near copies, repeats, nulls, empty and very long ones."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.choice([4, 5, 8, 30, 90, 300]))) for _ in range(60)]
    near = []
    for text in plain[:30]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    odd = [None, "", "  \n\t", "one", "it's DON'T 1234. <|endoftext|>x", "a\x1cb c", "日本語 テキスト",
           "same line here\n" * 40, "x" * 5000, " ".join(rng.choices(vocabulary, k=20000)),
           "Released under the MIT License. CC BY-NC 4.0, CC BY-NC", "Apache License, Version 2.0",
           "licensed under the new GNU General Public License version 3"]
    texts = [*plain, *near, *plain[:5], *odd]
    rows = [(i, t, "en", "s", "l", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, plain[0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_encoding_equals_the_tokenizers_library(docs, empty):
    library = Tokenizer.from_str(word_bpe())
    want = []
    for doc_id, text, *_ in _texts():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(decoded.encode()).hexdigest()))
    assert _ordered(bpe.encoding_digests(docs, word_bpe()).collect()) == _ordered(want)
    assert bpe.encoding_digests(empty, word_bpe()).count() == 0
    assert [r.n_tokens for r in bpe.encoding_digests(docs.where("text = ''"), word_bpe()).collect()] == [0]


def test_packing_covers_every_token_once(docs, empty):
    library = Tokenizer.from_str(word_bpe())
    rows = packing.packed_documents(docs, word_bpe(), capacity=256).collect()
    tokens = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in _texts())
    assert sum(r.length for r in rows) == tokens
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and len(sequences) <= -(-tokens // 256) + 1
    assert packing.packed_documents(empty, word_bpe()).count() == 0


def test_fullest_fill_is_the_best_subset_sum():
    rng = random.Random(3)
    for _ in range(200):
        counts = Counter(rng.choices(range(1, 30), k=rng.randint(1, 8)))
        room = rng.randint(0, 60)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums}
        fill = packing.fullest_fill(dict(counts), room)
        assert all(n <= counts[k] for k, n in fill.items())
        assert sum(k * n for k, n in fill.items()) == max(s for s in sums if s <= room)


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_texts_are_chosen_by_id_without_a_python_worker(spark):
    texts = spark.range(3000).selectExpr("nullif(id, 7) AS doc_id", "string(id) AS text")
    chosen = jaccard._perhaps_among(texts, texts.where("doc_id % 3 = 0"))
    found = [r.doc_id for r in chosen.collect()]
    assert {i for i in range(0, 3000, 3)} <= set(found) and None not in found and len(found) == len(set(found)) < 1100
    assert chosen.columns == texts.columns
    assert "Python" not in chosen._jdf.queryExecution().toString()


def test_texts_are_looked_up_before_they_are_shuffled(spark, tmp_path):
    spark.range(1000).selectExpr("id as doc_id", "repeat('word ', 50) as text").write.parquet(str(tmp_path / "texts"))
    texts = spark.read.parquet(str(tmp_path / "texts"))
    ids = texts.where("doc_id % 3 = 0").select("doc_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = jaccard._among(texts, ids.union(ids))
        plan = chosen._jdf.queryExecution().executedPlan().toString().splitlines()
        assert sorted(r.doc_id for r in chosen.collect()) == list(range(0, 1000, 3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet" in line and "text#" in line)
    above = [line for line in plan[:scan] if "Exchange hashpartitioning" in line or "Join" in line]
    assert "BroadcastHashJoin" in above[-1] or "BroadcastNestedLoopJoin" in above[-1], above


def test_near_copies_equal_all_pairs_comparison(docs, empty):
    sets = {i: _shingles(t) for i, t, *_ in _texts() if i is not None}
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    want = [(i, len(_shingles(t)), None if i is None else least[i]) for i, t, *_ in _texts()]
    assert _ordered(jaccard.near_copy_classes(docs).collect()) == _ordered(want)
    assert jaccard.near_copy_classes(empty).count() == 0
    kept = [r.doc_id for r in jaccard.without_near_copies(docs).where("doc_id is not null").collect()]
    assert set(kept) == set(least.values())


def test_one_row_of_every_class_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (1, a + " more"), (2, b), (3, c), (4, c), (4, ""), (4, None), (None, a)]
    got = jaccard.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 6
    assert {(r.doc_id, (r.text or "")[:1]) for r in got} == {(1, "a"), (2, "b"), (3, "c"), (4, ""), (None, "a")}


def test_other_columns_can_have_any_name(spark):
    rows = [(1, "a b c d e f g", 5), (2, "a b c d e f g", 6), (3, "other words", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int")
    assert sorted(map(tuple, jaccard.without_near_copies(docs).collect())) == [rows[0], rows[2]]
    marked = docs.withColumnRenamed("_id", "_target")
    assert lm_scoring.scored(marked, marked.select("doc_id")).count() == 3


def test_partners_always_share_a_key():
    rng = np.random.default_rng(5)
    for n in [*range(4, 40), 100, 500, 3000] * 4:
        a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        changed = (len(a) - 1) // 9  # out and in: similarity stays at 0.8 or more
        b = np.unique(np.concatenate([a[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)]))
        assert set(jaccard.sketch_keys(a)[0]) & set(jaccard.sketch_keys(b)[0])


def _measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if often[w] > 1 else set()
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_quality_measures_and_thresholds(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    rows = quality.judged(docs, labels).collect()
    assert _ordered(r[:6] for r in rows) == _ordered((i, *_measures(t)) for i, t, *_ in _texts())
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)
    assert quality.judged(empty, labels).count() == 0
    passed = quality.accepted(docs, labels)
    assert passed.columns == docs.columns and passed.count() == sum(r.kept for r in rows)


def test_cutoffs_keep_good_and_drop_bad_documents(spark):
    good = "word another thing else here now then more text again " * 1
    rows = [(i, " ".join(f"{w}{i}{j}" for j in range(6) for w in good.split()), "en") for i in range(3000)]
    bad = [(9000 + i, re.sub(" ", "$$$ ", rows[i][1]), "en") for i in range(50)]
    docs = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(3000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.accepted(docs, labels).select("doc_id").collect()}
    assert kept == set(range(3000))


def test_binomial_bound_is_exact(spark):
    cases = [(k, n) for n in (1, 7, 250) for k in (0, 1, 5, 40) if k <= n]
    got = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality.log_binomial_cdf(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for k, n, p in got:
        exact = sum(math.comb(n, i) * Fraction(1, 50) ** i * Fraction(49, 50) ** (n - i) for i in range(k + 1))
        assert math.exp(p) == pytest.approx(float(exact), rel=1e-9)


def test_the_ladder_is_arranged_without_the_labels_that_test_it(spark):
    # Made-up labels: the measure that catches only good documents comes last, whatever its first place.
    m = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,n_lines:long>"
    rows = [((100, 500, 0, 9, 0, 10), True)] * 20 + [((100, 500, 400, 0, 0, 10), False)] * 20
    risk = quality.Risk(ladders={"dup_line_share": (0.5,), "symbol_share": (0.5,)})
    assert list(quality.arranged(spark.createDataFrame(rows, f"_m {m}, good boolean"), risk).ladders) == [
        "symbol_share", "dup_line_share"]


def test_small_strata_get_cutoffs_too(spark):
    # Made-up texts: 240 labelled good ones are enough for a language, 100 in each of three languages for their pool.
    sizes = {"en": 2000, "de": 240, "a": 100, "b": 100, "c": 100, "none": 0}
    docs, good, want = [], [], set()
    for lang, size in sizes.items():
        for i in range(size + 10):
            text = " ".join(f"word{i}x{j}" for j in range(60))
            docs.append((len(docs), text if i < size else text.replace(" ", "$$$ "), lang))
            if i < size:
                good.append((docs[-1][0], 1))
                want.add(docs[-1][0])
    labels = spark.createDataFrame(good, "doc_id long, quality int")
    rows = quality.judged(spark.createDataFrame(docs, "doc_id long, text string, lang string"), labels).collect()
    assert {r.doc_id for r in rows if r.kept} == want


def test_license_phrases(docs, empty):
    def phrases(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        found = [(i, t.label) for t in licenses.PHRASES for i in range(len(words))
                 if words[i:i + len(t.text.split())] == t.text.split()]
        at = [i for i, _ in found]
        return (len(words), len(found), min(at, default=None), max(at, default=None),
                ",".join(sorted({x for _, x in found})))

    rows = licenses.scanned(docs).collect()
    assert _ordered(r[:6] for r in rows) == _ordered((i, *phrases(t)) for i, t, *_ in _texts())
    # One word put in: two diagonals, one notice.
    assert "gpl-3" in {r["labels"] for r in rows}
    assert licenses.scanned(empty).count() == 0


def test_unigram_counts_equal_the_tokenizers_library(docs, empty):
    vocabulary = unigram.ranked_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"))
    worst = min(score for _, score in vocabulary)
    library = Tokenizer(models.Unigram(
        [("<unk>", 0.0), *vocabulary, *((f"<0x{b:02X}>", worst) for b in range(256))], unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    want = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in _texts()]
    assert _ordered(unigram.token_counts(docs, vocabulary).collect()) == _ordered(want)
    assert unigram.token_counts(empty, vocabulary).count() == 0


def test_language_model_prefers_the_target(spark, docs, empty):
    rng = random.Random(1)
    a, b = ([f"{x}{i}" for i in range(50)] for x in "ab")
    rows = [(i, " ".join(rng.choices(a if i % 2 else b, k=80))) for i in range(200)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    scores = {r.doc_id: r.entropy_difference for r in lm_scoring.scored(mixed, target).collect()}
    unseen = range(100, 200)
    assert max(scores[i] for i in unseen if i % 2) < min(scores[i] for i in unseen if not i % 2)
    assert lm_scoring.scored(docs, target).count() == docs.count()
    assert lm_scoring.scored(empty, target).count() == 0


def test_language_model_counts_every_pair_by_itself(spark, monkeypatch):
    # Many more distinct words and pairs than a small table could keep apart, in several chunks.
    monkeypatch.setattr(lm_scoring, "SLICE_WORDS", 100)
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.3)) % 10**6}" for _ in range(400))) for i in range(300)]
    rows += [rows[0], (None, "w1 w2 W1"), (1000, "")]
    target = set(range(0, 300, 3))
    words = [t.lower().split() for _, t in rows]
    counts = [Counter(), Counter()]  # of all texts and of the target
    for (i, _), w in zip(rows, words):
        for model in (0, 1) if i in target else (0,):
            counts[model].update([*w, *zip(w, w[1:])])
    sums = [sum(n for k, n in c.items() if isinstance(k, str)) for c in counts]
    size = sum(isinstance(k, str) for k in counts[0])
    want = []
    for (i, _), w in zip(rows, words):
        own, losses = Counter([*w, *zip(w, w[1:])]), []
        for model in (1, 0):
            out = own if i in target or not model else Counter()
            total, loss = max(sums[model] - sum(out[x] for x in set(w)), 1), 0
            for before, x in zip([None, *w], w):
                p = 0.05 * (counts[0][x] - own[x] + 1) / (sums[0] - len(w) + size)
                p += 0.45 * (counts[model][x] - out[x]) / total
                if before:
                    pair = counts[model][before, x] - out[before, x]
                    p += 0.5 * pair / max(counts[model][before] - out[before], 1)
                loss -= np.log2(p)
            losses.append(loss / len(w) if w else None)
        want.append((i, len(w), *losses))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i,) for i in target], "doc_id long")
    got = [tuple(r)[:4] for r in lm_scoring.scored(texts, marks).collect()]
    for a, b in zip(_ordered(got), _ordered(want), strict=True):
        assert a[:2] == b[:2] and a[2:] == (pytest.approx(b[2:]) if b[1] else b[2:])


def test_toxicity_learns_insults_but_not_group_names(spark, docs, empty):
    # Made-up labelled texts: insults are toxic, and one group is named mostly in toxic ones.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices([f"w{j}" for j in range(80)], k=30)
        words += ["nasty", "vile"] if toxic else []
        words += ["muslim"] if rng.random() < (0.6 if toxic else 0.05) else []
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    tests = [(1000, "w1 w2 a muslim neighbour w3"), (1001, "w1 w2 a vile nasty neighbour w3")]
    texts = spark.createDataFrame(rows + tests, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.scored(texts, marks).collect()}
    assert got[1000].predicted == 0 and got[1001].predicted == 1
    held = [r for i, r in got.items() if i < 600 and r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held)
    assert toxicity.scored(docs, marks).count() == docs.count()
    assert toxicity.scored(empty, marks).count() == 0
    assert all(r.score < 1e-5 for r in toxicity.scored(docs, marks.limit(0)).collect())


def test_toxicity_trains_on_all_texts_but_near_copies(spark, monkeypatch):
    # Made-up labelled texts, most of which share a greeting, and copies of one of them.
    greeting = "dear all good morning and welcome to the weekly news issue 68511 "
    texts = [greeting * (i % 4 > 0) + " ".join(f"w{i}x{j}" for j in range(20)) for i in range(40)]
    rows = [(i, t) for i, t in enumerate([*texts, *texts[:1] * 10])]
    sizes = []
    monkeypatch.setattr(toxicity, "_minimise",
                        lambda y, at, words, training: sizes.append(len(y)) or np.zeros(len(words) + 1))
    toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"),
                 spark.createDataFrame([(i, int(0 < i < 20)) for i, _ in rows], "doc_id long, toxic int"))
    assert sizes == [40]
