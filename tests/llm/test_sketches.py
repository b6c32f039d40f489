"""Sketches keep what plain code would, and estimate likeness and containment."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from netpulse.llm.sketches import as_text, containment, likeness, merged, sketch


def test_estimates(spark):
    rng = random.Random(9)
    words = [[f"w{rng.randrange(10 ** 6)}" for _ in range(6000)] for _ in range(8)]
    rows = [(" ".join(w[:4000]), " ".join(w[2000:]), " ".join(w[1000:1400])) for w in words]
    got = spark.createDataFrame(rows, "a string, b string, c string").select(*[sketch(x).alias(x) for x in "abc"]).select(
        likeness("a", "b").alias("alike"), containment("c", "a").alias("inside"), containment("a", "c").alias("outside"),
        likeness("b", "c").alias("apart"), (F.size("a") / 3996).alias("share"), F.size(merged("a", "b")).alias("both")).collect()
    for r in got:
        assert abs(r.alike - 1 / 3) < 0.08 and r.inside == 1 and abs(r.outside - 0.1) < 0.05 and r.apart == 0
        assert abs(r.share - 0.25) < 0.04 and abs(r.both / 5996 - 0.25) < 0.04


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", " one\t", "one two three four five", "one two three four  five", "ü 漢 " * 5000]
    got = [r.s for r in spark.createDataFrame([(t,) for t in texts], "text string").select(as_text(sketch("text")).alias("s")).collect()]
    assert got[0] == got[1] == got[2] == "" and len(got[3]) == 16 and got[3] == got[4] and got[5] == got[6]
    assert len(got[7]) in (16, 32)
    empty = F.array().cast("array<long>")
    assert spark.range(1).select(likeness(empty, empty), containment(empty, sketch(F.lit("a")))).first()[:] == (1.0, 1.0)


def test_short_passages_are_contained_or_unknown(spark):
    """Five-word passages of longer invented texts: never estimated to be absent."""
    rng = random.Random(2)
    texts = [[f"w{rng.randrange(900)}" for _ in range(200)] for _ in range(120)]
    rows = [(" ".join(t[at:at + 5]), " ".join(t)) for t in texts for at in [rng.randrange(195)]]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(containment(sketch("a"), sketch("b"))).collect()]
    assert set(got) == {None, 1.0} and 10 < got.count(1.0) < 60
