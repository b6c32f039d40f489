"""Toxicity on invented sentences: held-out accuracy, and insults with gaps or added letters."""

from __future__ import annotations

import random

import numpy as np

from netpulse.llm.toxicity import classify_toxicity, drop_toxic, one_in_five

INSULTS = ["blockhead", "numskull", "dunderpate"]


def made_up_rows():
    rng = random.Random(6)
    parts = "lo ma ri ten sol var ek um pra dis".split()
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        toxic = i % 6 == 0
        for _ in range(rng.randint(2, 4) if toxic else 0):
            insult = rng.choice(INSULTS)
            if i % 5 == 0:  # held-out texts hide theirs
                insult = rng.choice(["-".join(insult), insult[:3] + "x" + insult[3:], insult + "!!", " ".join(insult)])
            words.insert(rng.randrange(len(words)), insult)
        rows.append((i, " ".join(words), "clash", int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([r[:3] for r in rows] + [(2000, None, "x"), (2001, "", "x"), (None, "lo ma", "x"), (3, rows[3][1], "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(2001, None)], "doc_id long, toxic int")
    got = classify_toxicity(docs, labels, one_in_five()).collect()
    assert len(got) == len(rows) + 4 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {r[0]: r[3] for r in rows}
    held = [(truth[r.doc_id], r.predicted) for r in got if r.held_out and r.doc_id in truth]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert np.mean([b for a, b in held if a]) > 0.8
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.predicted for r in got)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in classify_toxicity(docs, labels, one_in_five()).collect()] == [0, 0]
    assert classify_toxicity(docs.limit(0), labels, one_in_five()).count() == 0
