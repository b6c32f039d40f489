"""Source mixing: targets against repeated sharing, and budgets met by whole documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from netpulse.llm.mixing import mix_sources, repeat_mixed


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        open_ = [s for s in names if s not in full]
        share = (total - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else share * weight[s] for s in names}
        full |= over


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["b", "a", "é", "Z", None, "tiny", "hot", "hot", "hot", "hot", "zz", "A1"]
    rows = [(i, " ".join(["word"] * int(rng.paretovariate(0.9) * 8 % 3000)), "x", rng.choice(sources)) for i in range(3000)]
    rows = [r for r in rows if r[3] != "tiny"] + [(9000, "only \t one", "x", "tiny")]
    return rows + [(9001, None, None, "void"), (9002, "", None, "void"), (5, rows[5][1], "x", rows[5][3]), (None, "no id", None, "b")]


def test_targets_are_met(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, source = defaultdict(int), {}
    for i, text, _, s in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source[i] = s
    want, taken = plain_targets(dict(sizes)), defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
        taken[s] += r.taken
    for s in sizes:
        assert taken[s] == pytest.approx(want[s], rel=0.01, abs=2)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)


def test_better_documents_come_sooner(spark):
    docs = spark.createDataFrame([(i, "word " * 10 + ("#" * 200 if i % 2 else ""), "hot" if i < 4000 else f"s{i % 2}")
                                  for i in range(4400)], "doc_id long, text string, source string")
    taken = {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.doc_id < 4000}
    assert sum(taken[i] for i in range(0, 4000, 2)) > 1.5 * sum(taken[i] for i in range(1, 4000, 2))


def test_repeated_and_empty(spark, rows):
    docs = spark.createDataFrame(rows[-8:], "doc_id long, text string, size string, source string")
    out = repeat_mixed(docs)
    assert out.columns == docs.columns and out.count() > 0
    assert repeat_mixed(docs.limit(0)).count() == 0


def test_empty_documents_never_exceed_the_most_copies(spark):
    """Made-up source whose budget takes its documents three times and more."""
    rows = [(i, "" if i % 2 else "word", "small") for i in range(80)] + [(i, "word " * 50, "large") for i in range(100, 400)]
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert r.copies <= 3 and (r["size"] or r.copies == r.target // r.source_size)
