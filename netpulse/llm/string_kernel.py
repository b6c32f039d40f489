"""A support vector machine on gap-weighted subsequences of letters.

Two words are alike if they share letters in the same order, three at a time,
less so the wider the gaps between them.  ``idxiot`` and ``i-d-i-o-t`` are
therefore still close to ``idiot``.  Nyström landmarks, words from both classes,
turn the kernel into a few hundred features for a linear machine.  Its decision
function is linear in the subsequences too, so after training it is a table of
their weights, and a word is scored by adding up its own.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from functools import cache

import numpy as np

#: Letters a-z have codes of their own, all others share the rest.
LETTERS = 64
#: A gap of one letter multiplies a subsequence's weight by this.
DECAY = 0.6
#: Longer words are scored in overlapping pieces of this length.
LONGEST = 24
LANDMARKS = 150
#: Strongest words of a toxic text that may be its insults.
WITNESSES = 10
ROUNDS = 3
#: Words of clean texts trained on at first; wrongly scored ones join later.
CLEAN_WORDS = 10_000

#: Subsequences looked up at a time, and training words whose features are multiplied at a time.
BLOCK = 1 << 17
ROWS = 2_000

NOT_LETTERS = re.compile(r"[\W\d_]+")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)").findall


def words_of(text: str | None) -> list[str]:
    """Lower-case words, and runs of single characters joined."""
    text = (text or "").lower()
    return text.split() + [run.replace(" ", "") for run in SPACED(text)]


@cache
def triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all three-letter subsequences of a word, and their weights, scaled to length 1."""
    at = np.array([(i, j, k) for k in range(length) for j in range(k) for i in range(j)], np.int64)
    weight = DECAY ** (at[:, 2] - at[:, 0] - 2.0)
    return at, (weight / np.sqrt((weight ** 2).sum())).astype(np.float32)


def by_length(words: list[str]):
    """For each length: which words have it, the subsequences of each, and their weights.

    Characters other than letters don't count.  Words with fewer than three
    letters have no subsequence; long ones appear once for each piece.
    """
    pieces: dict[int, tuple[list[int], list[str]]] = {}
    for k, word in enumerate(words):
        word = NOT_LETTERS.sub("", word)
        for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
            part = word[at:at + LONGEST]
            if len(part) >= 3:
                owner, parts = pieces.setdefault(len(part), ([], []))
                owner.append(k)
                parts.append(part)
    for length, (owner, parts) in pieces.items():
        at, weight = triples(length)
        step = max(1, BLOCK // len(at))
        for first in range(0, len(parts), step):
            points = np.frombuffer("".join(parts[first:first + step]).encode("utf-32-le"), "<u4").astype(np.int64).reshape(-1, length)
            codes = np.where((points >= 97) & (points < 123), points - 97, 26 + points % (LETTERS - 26))
            found = codes[:, at[:, 0]] * LETTERS ** 2 + codes[:, at[:, 1]] * LETTERS + codes[:, at[:, 2]]
            yield np.array(owner[first:first + step]), found, weight


class WordMachine:
    """Scores words by a table of subsequence weights; above 0 they are like insults."""

    MEMORY = 300_000

    def __init__(self, table: np.ndarray, bias: float):
        self.table, self.bias = table, bias
        self.known: dict[str, float] = {}

    def score(self, words: list[str]) -> np.ndarray:
        best = np.full(len(words), -1.0, np.float32)
        for owner, found, weight in by_length(words):
            np.maximum.at(best, owner, self.table[found] @ weight + self.bias)
        return best

    def score_text(self, text: str | None) -> np.ndarray:
        """Scores of all words of a text; those seen before are remembered."""
        words = words_of(text)
        if len(self.known) > self.MEMORY:
            self.known.clear()
        new = [w for w in set(words) if w not in self.known]
        self.known.update(zip(new, self.score(new).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.float32, len(words))


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words with landmarks."""
    ids: dict[int, int] = {}
    entries = []
    for owner, found, weight in by_length(landmarks):
        for k, row in zip(owner, found):
            entries += [(ids.setdefault(t, len(ids)), k, w) for t, w in zip(row.tolist(), weight)]
    table = np.zeros((len(ids) + 1, len(landmarks)), np.float32)
    for t, k, w in entries:
        table[t, k] += w
    place = np.full(LETTERS ** 3, len(ids))
    place[list(ids)] = list(ids.values())
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for owner, found, weight in by_length(words):
        part = np.zeros((len(owner), len(landmarks)), np.float32)
        for column, w in zip(place[found].T, weight):
            part += w * table[column]
        np.maximum.at(out, owner, part)
    return out


def squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, keep: float = 1.0) -> np.ndarray:
    """Weights (the last is the bias) of a linear machine with squared hinge loss, by Newton steps.

    The normal equations are summed over blocks of rows, so that ``x`` is never copied whole.
    """
    w = np.zeros(x.shape[1] + 1)
    for _ in range(20):
        left, right = keep * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), ROWS):
            part = np.hstack([x[at:at + ROWS], np.ones((len(x[at:at + ROWS]), 1))])
            inside = y[at:at + ROWS] * (part @ w) < 1
            part = part[inside]
            weighted = part * cost[at:at + ROWS][inside, None]
            left += weighted.T @ part
            right += weighted.T @ y[at:at + ROWS][inside]
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train_machine(texts: list[str], toxic: list[bool], seed: int = 0) -> WordMachine:
    """Learn insults from texts of which only the label of the whole is known.

    Every word of a clean text is clean.  Which words of a toxic text are its
    insults is found by turns: first those that toxic texts have more often
    than clean ones, then those that the machine itself scores highest.
    """
    bags = [list({sys.intern(w) for w in words_of(t) if len(w) >= 3}) for t in texts]
    bad, good = Counter(), Counter()
    for bag, label in zip(bags, toxic):
        (bad if label else good).update(bag)
    n_bad, n_good = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    # How many standard deviations the count in toxic texts is above what clean texts let expect.
    excess = {w: (n - (e := (good[w] + 0.5) * n_bad / n_good)) / np.sqrt(e + 1) for w, n in bad.items() if n > 1}
    rng = np.random.default_rng(seed)
    clean = sorted(good)
    clean = [clean[k] for k in rng.permutation(len(clean))]
    signs = sorted(excess, key=lambda w: (-excess[w], w))[:LANDMARKS]
    landmarks = signs + clean[:LANDMARKS]
    if not signs or not clean:
        return WordMachine(np.zeros(LETTERS ** 3, np.float32), -1.0)
    values, vectors = np.linalg.eigh(similarities(landmarks, landmarks).astype(float))
    use = values > 1e-3
    basis = (vectors[:, use] / np.sqrt(values[use])).astype(np.float32)

    score, negatives = (lambda words: np.array([excess.get(w, 0) - 3 for w in words])), clean[:CLEAN_WORDS]
    for turn in range(ROUNDS):
        witnesses: Counter[str] = Counter()
        for bag, label in zip(bags, toxic):
            if label and bag:
                found = score(bag)
                witnesses.update(bag[k] for k in np.argsort(-found)[:WITNESSES] if found[k] > 0)
        positives = list(witnesses)
        x = similarities(positives + negatives, landmarks) @ basis
        y = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        cost = np.concatenate([[witnesses[w] for w in positives], [good[w] * n_bad / n_good for w in negatives]])
        weights = squared_hinge(x, y, cost)
        table = np.zeros(LETTERS ** 3, np.float32)
        for owner, found, weight in by_length(landmarks):
            for k, row in zip(owner, found):
                np.add.at(table, row, weight * np.float32(basis[k] @ weights[:-1]))
        machine = WordMachine(table, float(weights[-1]))
        score = machine.score
        held = set(negatives)
        negatives = negatives + [w for w, s in zip(clean, score(clean)) if s > -0.5 and w not in held]
    return machine
