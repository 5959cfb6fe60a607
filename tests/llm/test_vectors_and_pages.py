"""Vector search and web archives against brute force, round trips and damaged files."""

import hashlib
import zlib

import numpy as np
from pyspark.sql import functions as F

from compclose.llm import topk, warc


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (700, 12)) * rng.exponential(1, (700, 1))
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (None, [1.0] * 12, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"),
           (920, [1.0, 2.0], "x"), (903, [], "x")]
    schema = "vec_id long, embedding array<double>, score string"
    got = topk.top_products(spark.createDataFrame(rows + odd, schema), F.col("vec_id") % 20 == 0, k=7)
    whole = {i: np.floor(np.array(v) * 64) for i, v, _ in rows} | {920: np.array([64.0, 128] + [0] * 10)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.top_products(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_query_ids_are_one_query(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 1, (300, 8)))]
    rows += [rows[0], rows[0], (20, rng.normal(0, 1, 8).tolist()), rows[7]]
    got = topk.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                            F.col("vec_id") % 20 == 0, k=9)
    whole = [(i, np.floor(np.array(v) * 64)) for i, v in rows]
    want = []
    for q in range(0, 300, 20):
        own = [v for i, v in whole if i == q]
        scores = sorted((-max(int(x @ v) for x in own), i) for i, v in whole if i != q)
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:9], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_archive_round_trip(spark):
    big = "<p>página</p>" * 100
    rows = [(1, "http://a/ b\r\n", big, 0), (2, None, big, 0), (3, "u", None, 0), (4, "u", "", 0), (5, "u", "small", 0),
            (6, "u", "small", 0), (2, None, big, 0), (None, "u", big, 0)]
    schema = "page_id long, url string, html string, payload int"
    got = warc.archived(spark.createDataFrame(rows, schema)).collect()
    want = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        revisit = page_id == 1
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                     2 if revisit else None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert warc.archived(spark.createDataFrame([], schema)).count() == 0


def test_salvage_skips_and_logs_damage():
    # Deliberately damaged archives, made up for the test.
    def record(i):
        data = f"page {i} ".encode() * 50
        return warc._record(i, "u", data, hashlib.sha1(data).hexdigest(), None, "2024-01-01T00:00:00Z")

    for pack in (warc._packed, bytes):
        parts = [pack(record(i)) for i in range(5)]
        damaged = bytearray(parts[1])
        damaged[len(damaged) // 2] ^= 0xFF
        data = parts[0] + bytes(damaged) + parts[2] + b"noise" + parts[3] + parts[4][:-20]
        found = list(warc.salvage(data))
        assert [r["page_id"] for r in found if "problem" not in r] == [0, 2, 3]
        gaps = [(r["start"], r["length"]) for r in found if "problem" in r]
        after = len(parts[0]) + len(damaged) + len(parts[2])
        assert gaps == [(len(parts[0]), len(damaged)), (after, 5), (after + 5 + len(parts[3]), len(parts[4]) - 20)]


def test_salvage_keeps_the_sound_records_of_a_damaged_member():
    # Deliberately damaged archives, made up for the test.
    rng = np.random.default_rng(5)
    records = []
    for i in range(6):
        data = rng.bytes(3000).hex().encode()
        records.append(warc._record(i, "u", data, hashlib.sha1(data).hexdigest(), None, "2024-01-01T00:00:00Z"))
    bad = records[2].replace(b"Content-Length: ", b"Content-Length: x")
    last = warc._packed(records[5])

    def pages(data):
        return [r["page_id"] for r in warc.salvage(data) if "problem" not in r]

    one = warc._packed(b"".join([*records[:2], bad, *records[3:5]]))
    assert pages(one + last) == [0, 1, 3, 4, 5]
    gap = [r for r in warc.salvage(one + last) if "problem" in r]
    start = len(records[0] + records[1])
    assert [(r["start"], r["length"]) for r in gap] == [(0, len(one))]
    assert gap[0]["problem"].endswith(f"{start} to {start + len(bad)}")

    whole = warc._packed(b"".join(records[:5]))
    assert pages(whole[:-1000]) == [0, 1, 2, 3]
    broken = bytearray(whole)
    broken[-1] ^= 0xFF  # the length in the trailer
    assert pages(bytes(broken) + last) == [5]
    unproven = [r["page_id"] for r in warc.salvage(bytes(broken) + last) if "problem" in r]
    assert unproven == [0, 1, 2, 3, 4]
    stored = zlib.compress(b"".join(records[:5]), 0, 31)
    assert pages(stored[:-100] + last) == [0, 1, 2, 3, 5]
    flipped = bytearray(stored)
    flipped[len(stored) // 2] ^= 0xFF  # in the third record's payload
    assert pages(bytes(flipped) + last) == [0, 1, 3, 4, 5]
