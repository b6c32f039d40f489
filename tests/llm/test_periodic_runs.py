"""Periodic runs against a scan of every period in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from netpulse.llm import periodic_runs as pr


def plain_runs(symbols, min_length, repeats):
    found = {}
    for p in range(1, len(symbols) // repeats + 1):
        at = 0
        while at + p < len(symbols):
            end = at
            while end + p < len(symbols) and symbols[end] == symbols[end + p]:
                end += 1
            if end + p - at >= max(min_length, repeats * p):
                found.setdefault((at, end + p - at), p)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def sequences(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        out = [rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 2)):
            if out:
                a = rng.randrange(len(out))
                p = rng.randint(1, (len(out) - a) // 2 + 1)
                out[a:] = [out[a + i % p] for i in range(len(out) - a)]
        yield out


@pytest.mark.parametrize("block", [7, 1 << 16])
@pytest.mark.parametrize("min_length, repeats", [(24, 3), (2, 2), (6, 4)])
def test_runs_match_scan(monkeypatch, block, min_length, repeats):
    monkeypatch.setattr(pr, "PAIR_BLOCK", block)
    for symbols in sequences(block, 150):
        got = pr.periodic_runs(np.array(symbols, np.int64), min_length, repeats)
        assert [tuple(r) for r in got.tolist()] == plain_runs(symbols, min_length, repeats)


def test_common_prefixes_match_comparison():
    for symbols in sequences(1, 60):
        pairs = [(a, b) for a in range(len(symbols) + 1) for b in range(len(symbols) + 1) if a != b]
        if pairs:
            left, right = np.array(pairs).T
            want = [next((k for k in range(len(symbols)) if max(a, b) + k >= len(symbols) or symbols[a + k] != symbols[b + k]))
                    for a, b in pairs]
            assert pr.CommonPrefixes(np.array(symbols, np.int64))(left, right).tolist() == want


def test_long_uniform_text_takes_few_comparisons():
    assert pr.periodic_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_collapsed_texts_and_odd_rows(spark):
    chant = "we want more " * 9
    rows = [(1, f"they sang {chant}and left", "clash"), (1, f"they sang {chant}and left", "clash"), (None, "ha " * 30, "clash"),
            (2, None, "clash"), (3, "", "clash"), (4, "no\trun   here", "clash"), (5, "ha " * 23, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = pr.collapse_runs(docs).withColumn("best", pr.strongest_run())
    out = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.best and tuple(r.best)) for r in got.collect()), key=str)
    sung = (1, [(2, 27, 3)], "they sang we want more and left", (2, 27, 3))
    assert out == sorted([sung, sung, (None, [(0, 30, 1)], "ha", (0, 30, 1)), (2, [], "", None), (3, [], "", None),
                          (4, [], "no run here", None), (5, [], ("ha " * 23).strip(), None)], key=str)
    assert pr.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run_compares_fractions_exactly(spark):
    runs = [(0, 70, 23), (100, 10 ** 9 + 1, 10 ** 8), (5, 10 ** 9, 10 ** 8), (9, 20 * 10 ** 8 + 2, 2 * 10 ** 8)]
    df = spark.createDataFrame([(runs,), ([],)], f"runs {pr.RUNS}")
    assert [r.best and tuple(r.best) for r in df.select(pr.strongest_run().alias("best")).collect()] == [runs[1], None]
