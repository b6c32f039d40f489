"""Language-model scores: the baseline against plain counting, the model against the baseline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from netpulse.llm import attention, lm_scoring
from netpulse.llm.subwords import tokenizer_file

VOCABULARY = tokenizer_file("byte_bpe_50k.json")


def made_up_texts():
    """Invented sentences in two word sets, so that context tells what comes next."""
    rng = random.Random(2)
    sets = [[a + b for a in "ba ko ti mu re".split() for b in "lan dor fis".split()] + [w] * 9 for w in ("the", "und")]
    texts = [" ".join(rng.choice(sets[i % 2]) for _ in range(rng.randint(1, 250))) for i in range(400)]
    return texts + [None, "", "The THE the", "Ünï \t 漢字", "once " * 3000, texts[0], texts[0]]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "HEAD", 8)
    texts = made_up_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out string, row int")
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 7 == 2, VOCABULARY).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("T", "t").replace("H", "h").replace("E", "e"))
              + ["<end>"] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 7 == 2, len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.lit(True), VOCABULARY).collect()}
    assert got[1].base_score == 0 and got[1].n_known == 0 and got[None].n_tokens == 1
    assert lm_scoring.score_texts(docs.limit(0), F.lit(True), VOCABULARY).count() == 0


def test_every_window_is_trained_on_once():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, attention.IDS, n) for n in (1, 5, 16, 17, 400, 3, 90)]
    dealt = [lm_scoring.dealt_windows(texts, np.arange(len(texts)), turn)[1] for turn in range(lm_scoring.ROUNDS)]
    found = np.concatenate(dealt).ravel()
    assert sorted(found[found >= 0]) == sorted(np.concatenate(texts))


def made_up_model(rng):
    tree = attention.Tree(rng.integers(0, 99, attention.IDS) * (1 + 1000 * (np.arange(attention.IDS) < 300)))
    odds = tree.step_odds(rng.integers(0, 9, (attention.CLASSES, attention.CLASSES)))
    return attention.AttentionModel(tree, odds, rng.normal(0, 0.3, (attention.ROWS, attention.WIDTH)))


def test_windows_score_each_token_once_and_see_no_future():
    rng = np.random.default_rng(0)
    model = made_up_model(rng)
    text = rng.integers(0, attention.IDS, 75)
    seen, targets, _ = attention.windows([text])
    assert targets[targets >= 0].tolist() == text.tolist()
    before = model.log_probabilities(seen, targets).ravel()[:75]
    text[50] = (text[50] + 1) % attention.IDS
    after = model.log_probabilities(*attention.windows([text])[:2]).ravel()[:75]
    assert np.allclose(before[:50], after[:50], atol=1e-5) and not np.allclose(before[51:], after[51:], atol=1e-3)


def test_context_tells_rare_ids_apart():
    model = made_up_model(np.random.default_rng(4))
    ids = np.arange(attention.IDS)
    found = []
    for first in (40_000, 40_001):
        seen, targets, _ = attention.windows([np.array([first, 0, 7])])
        seen, targets = np.repeat(seen, len(ids), axis=0), np.repeat(targets, len(ids), axis=0)
        targets[:, 0], targets[:, 1] = -1, ids
        found.append(model.log_probabilities(seen, targets)[:, 1])
        assert math.isclose(np.exp(found[-1].astype(float)).sum(), 1, rel_tol=1e-3)
    one, other = (f[40_000:40_100] - f[40_100] for f in found)
    assert np.abs(one - other).max() > 0.01


def test_gradient():
    rng = np.random.default_rng(1)
    model = made_up_model(rng)
    seen, targets, _ = attention.windows([rng.integers(0, attention.IDS, 60)])
    _, rows, slope = model.gradient(seen, targets)
    for at in np.argsort(-np.abs(slope), axis=None)[:400:20]:
        row, column = np.unravel_index(at, slope.shape)
        losses = []
        for step in (0.01, -0.01):
            weights = model.weights.copy()
            weights[rows[row], column] += step
            losses.append(attention.AttentionModel(model.tree, model.odds, weights).gradient(seen, targets)[0])
        assert math.isclose((losses[0] - losses[1]) / 0.02, slope[row, column], rel_tol=0.05, abs_tol=1e-4)
