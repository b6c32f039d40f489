"""Leaks of test items: planted copies, edited copies and clean texts."""

from __future__ import annotations

import random

import numpy as np

from netpulse.llm.decontamination import align, drop_leaks, find_leaks


def plain_score(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            best[i][j] = max(0, best[i - 1][j - 1] + (2 if a[i - 1] == b[j - 1] else -1), best[i - 1][j] - 1, best[i][j - 1] - 1)
    return max(map(max, best))


def test_alignment_matches_the_plain_recursion():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(1, 15)).astype(np.uint64) for _ in range(2))
        matched, start, end = align(a, b)
        assert matched <= min(len(a), end - start)
        if matched:
            assert plain_score(a, b[start:end]) == plain_score(a, b)


def test_planted_leaks_are_found(spark):
    """All texts are invented words; some documents hold an item, whole or with a sixth of its words changed."""
    rng = random.Random(8)
    words = ["the", "of", "and", "a"] * 40 + [f"w{i}" for i in range(400)]
    def text(n):
        return [rng.choice(words) for _ in range(n)]

    items = [(i, " ".join(text(rng.randint(12, 60)))) for i in range(30)]
    rows, want = [], set()
    for i in range(600):
        body = text(rng.randint(0, 600))
        if i % 4 == 0:
            item, passage = rng.choice(items)
            passage = passage.split()
            if i % 8 == 0:
                for at in range(2, len(passage), 6):
                    passage[at] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = [passage[0].upper() + ","] + passage[1:]
            want.add((i, item))
        rows.append((i, " ".join(body), "clash"))
    rows += [(700, None, "x"), (701, "", "x"), (None, items[0][1], "x"), (702, (items[1][1] + ". ") * 400, "x"), (702, "again", "x")]
    want.add((702, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    tests = spark.createDataFrame(items + [(90, None), (91, "..."), (None, "no id")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs, tests).collect()}
    assert set(got) == want
    assert all(0.7 <= r.similarity <= 1 for r in got.values())
    kept = drop_leaks(docs, tests)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((r[0] for r in rows if r[0] not in {d for d, _ in want}), key=str)
    assert find_leaks(docs.limit(0), tests).count() == find_leaks(docs, tests.limit(0)).count() == 0


def test_edited_copy_beside_an_exact_one(spark):
    words = [f"word{k}" for k in range(20)]
    edited = [f"other{k}" if k in (3, 7, 11, 15, 19) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert {(r.doc_id, r.similarity) for r in find_leaks(docs, items).collect()} == {(1, 1.0), (2, 0.75)}
