"""Source comparison and importance resampling against plain Python on small rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from compclose.llm import divergence, importance

SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int, score double"


def _rows() -> list[tuple]:
    """Made-up documents in three languages, with nulls, repeats, ties and long texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdéßЖ", k=rng.randint(1, 5))) for _ in range(120)]
    rows = []
    for i in range(150):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "ü", "", None])
        text = rng.choice([" ", ", ", "-1x"]).join(rng.choices(words, k=rng.choice([0, 1, 3, 25, 60]))).upper()
        rows.append((i, text, lang, source))
    rows += [(200, None, "en", "silent"), (201, "", "fr", "x"), (202, "lonely words", "fr", "y"), rows[3], rows[3],
             (None, rows[5][1], "en", "a"), (203, " ".join(rng.choices(words, k=30_000)), "en", "long"),
             (204, "x" * 3000 + " " + "y" * 70, "en", "b")]
    return [(*r, "t", 1, 0.5) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _divergence(top: int) -> set[tuple]:
    uses, n_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in _rows():
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lowered(text))
        uses[lang, source].update(terms)
        n_docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in n_docs[lang].items() if n >= 3]
        counts = {s: [uses[g, s][t] for t in kept] for g, s in groups if g == lang}
        counts[None] = [sum(c) for c in zip(*counts.values())]
        p = {s: [1 + 10 ** 9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in counts.items()}
        for s in counts.keys() - {None}:
            def ranked(part, items, limit):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit], 1):
                    out.add((lang, s, part, item, value, rank))

            ranked("pair", [(sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o)
                            for o in counts.keys() - {s, None}], None)
            ranked("term", [((a - b) ** 2 // b, t) for a, b, n, t in zip(p[s], p[None], counts[s], kept)
                            if n and a > b], top)
    return out


@pytest.mark.parametrize("digest_bits, top", [(64, 200), (64, 5), (4, 5)])
def test_source_divergence_equals_brute_force(docs, monkeypatch, digest_bits, top):
    """With four bits, most terms share their digest with others."""
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    got = divergence.audited(docs, divergence.Audit(top=top, digest_bits=digest_bits)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _divergence(top)


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([[0, 10 ** 14, 7 * 10 ** 14]]), np.array([10 ** 15 + 7])
    assert divergence.shares(counts, total).tolist() == [[1 + 10 ** 9 * (n + 1) // (10 ** 15 + 7) for n in counts[0].tolist()]]


def _features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowered(text))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def test_resampling_equals_brute_force(spark, docs):
    target = [(1, "ab éß x"), (2, None), (3, "a ab a ab")]
    draw = importance.Draw(buckets=97, percent=40)
    sums = []
    for texts in ([r[1] for r in _rows()], [t for _, t in target]):
        counts = Counter(zlib.crc32(f.encode()) % 97 for t in texts for f in _features(t)[0])
        sums.append([counts[b] for b in range(97)])
    gains = [math.floor(1000 * math.log((t + 1) * (sum(sums[0]) + 97) / ((s + 1) * (sum(sums[1]) + 97))))
             for s, t in zip(*sums)]
    rows = []
    for doc_id, text, *_ in _rows():
        features, n_words = _features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 97] for f in features) // max(len(features), 1)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score, n_words >= 20))
    eligible = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = eligible[:40 * len(eligible) // 100]
    want = [(*r[:4], i) for i, r in enumerate(drawn, 1)]
    got = importance.resampled(docs, spark.createDataFrame(target, "item_id long, text string"), draw).collect()
    assert sorted((tuple(r) for r in got if r["rank"]), key=lambda r: r[4]) == want
    assert Counter(tuple(r)[:4] for r in got) == Counter(r[:4] for r in rows)


def test_checksums_of_rows_equal_single_ones():
    rows = np.random.default_rng(3).integers(0, 256, (50, 9), np.uint8)
    assert importance.row_checksums(rows).tolist() == [zlib.crc32(r.tobytes()) for r in rows]


def test_empty_tables_give_empty_results(spark, docs):
    empty = spark.createDataFrame([], SCHEMA)
    assert divergence.audited(empty).count() == 0
    assert importance.resampled(empty, docs).count() == 0
    assert importance.resampled(docs, empty).count() == len(_rows())
