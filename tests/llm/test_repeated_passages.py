"""Removed passages against a comparison of all windows in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from netpulse.llm import difference_cover, repeated_passages

SCHEMA = "doc_id long, text string, chunk string, _id string"


def plain_removal(docs, window):
    """For each row: words, removed words and what is left."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        if i is not None:
            for at in range(len(words) - window + 1):
                key = tuple(words[at:at + window])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Invented texts that share passages of many lengths, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "côde"]
    shared = [[rng.choice(words) for _ in range(n)] for n in (5, 12, 13, 14, 20, 60)]
    rows = [(None, "x " * 40), (None, "x " * 40), (900, None), (901, ""), (902, " \t\x0b"), (903, "x " * 40), (-4, "x " * 14),
            (5, "same id " * 9), (5, "same id " * 9), (905, " ".join(["no", "break"] * 20))]
    for i in range(120):
        text = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(shared)
            cut = rng.randrange(4)
            text += [rng.choice(words) for _ in range(rng.randint(0, 9))] + passage[cut:]
        rows.append((rng.randrange(10_000, 20_000), rng.choice([" ", "\n", "  "]).join(text)))
    return rows


@pytest.mark.parametrize("chunk_bytes", [300, 8 << 20])
@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_comparison_of_all_windows(spark, monkeypatch, chunk_bytes, window):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)
    got = repeated_passages.drop_repeated_passages(docs, window=window)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_removal(rows, window)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.drop_repeated_passages(docs).count() == 0


def test_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, f"{i} " * 20) for i in range(20)], "doc_id long, text string")
    out = repeated_passages.drop_repeated_passages(docs)
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len([line for line in final.splitlines() if "ReusedExchange" in line and "_text#" in line]) == 2


@pytest.mark.parametrize("period", sorted(difference_cover.COVERS))
def test_every_pair_of_positions_meets_in_the_cover(period):
    shift, inside = difference_cover.shifts(period), difference_cover.members(period)
    for a in range(period):
        for b in range(period):
            assert inside[(a + shift[a, b]) % period] and inside[(b + shift[a, b]) % period]
