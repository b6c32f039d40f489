"""A small causal self-attention language model in numpy.

The model reads subword ids, each with an embedding of its own.  It predicts
the next id by yes-or-no steps down one binary tree (a Huffman tree), in which
frequent ids are near the top; a token takes about ten steps.  Each step starts
from counts: at the top of the tree from those after the id before, further
down from the ids' own.  One attention layer over a window of up to
``2 * STEP`` ids shifts them.

Texts are cut into steps of ``STEP`` tokens.  A window is a step with the one
before it, so windows overlap by half, and each token is scored once: in the
second half of its window, where it sees at least ``STEP`` ids of context
unless the text has just begun.
"""

from __future__ import annotations

import numpy as np

IDS = 1 << 16
#: Parts of the ids below the top of the tree; a frequent id is a part of its own.
CLASSES = 1024
WIDTH = 16
STEP = 16
#: Windows computed at a time.
BATCH = 128
#: How many times a class's own share counts as bigrams seen.
PRIOR = 5.0

#: Rows of the weights by part: embeddings, tree nodes, and those that every batch changes.
PARTS, ROWS = {}, 0
for _name, _rows in {"embed": IDS, "node": IDS, "place": 2 * STEP, "query": WIDTH, "key": WIDTH, "value": WIDTH}.items():
    PARTS[_name], ROWS = slice(ROWS, ROWS + _rows), ROWS + _rows
DENSE = PARTS["place"].start
#: Step of the rows of single ids and nodes, as a multiple of the others' step.
SPARSE_RATE = 30
#: Added to the scores of the key positions that a query in the second half of a window must not see.
FUTURE = np.where(np.arange(2 * STEP) > np.arange(STEP, 2 * STEP)[:, None], -1e9, 0).astype(np.float32)


class Tree:
    """The Huffman tree of all ids by their counts.

    Nodes are numbered from the root by falling count.  ``up`` holds the node
    above each node and, from ``IDS`` on, above each id; ``right`` tells on
    which side.
    """

    def __init__(self, counts: np.ndarray):
        order = np.argsort(counts, kind="stable")
        leaves, inner = (counts[order] + 0.5).tolist() + [np.inf] * 2, [np.inf] * (IDS + 1)
        self.up, self.right = np.zeros(2 * IDS, np.int32), np.zeros(2 * IDS, bool)
        odds, leaf, low = np.zeros(IDS, np.float32), 0, 0
        for made in range(IDS - 1):
            mass = []
            for side in (False, True):
                if leaves[leaf] <= inner[low]:
                    below, leaf = IDS + order[leaf], leaf + 1
                    mass.append(leaves[leaf - 1])
                else:
                    below, low = IDS - 2 - low, low + 1
                    mass.append(inner[low - 1])
                self.up[below], self.right[below] = IDS - 2 - made, side
            inner[made] = mass[0] + mass[1]
            odds[IDS - 2 - made] = np.log(mass[1] / mass[0])
        #: Log odds of each node's right side.
        self.odds = odds
        self._find_paths()

    def _find_paths(self) -> None:
        """Each id's steps, one id after the other: the nodes and the side taken, as 1 or -1."""
        at, levels = np.arange(IDS, 2 * IDS), []
        ids = np.arange(IDS)
        self.kind = np.full(IDS, -1)
        while len(ids):
            above = self.up[at]
            # Where a path enters the top of the tree tells the id's class.
            enters = (above < CLASSES - 1) & (self.kind[ids] < 0)
            self.kind[ids[enters]] = 2 * above[enters] + self.right[at[enters]]
            levels.append((ids, above, self.right[at]))
            ids, at = ids[above > 0], above[above > 0]
        ids, nodes, right = (np.concatenate(column) for column in zip(*levels))
        order = np.argsort(ids, kind="stable")
        self.nodes, self.sides = nodes[order].astype(np.uint16), np.where(right[order], 1, -1).astype(np.int8)
        self.depth = np.bincount(ids, minlength=IDS)
        self.start = np.cumsum(self.depth) - self.depth
        self.kind = np.unique(self.kind, return_inverse=True)[1]

    def step_odds(self, pairs: np.ndarray) -> np.ndarray:
        """Log odds of the top nodes' right sides after each class, then those of all nodes whatever is before."""
        share = pairs.sum(axis=0) + 0.1
        share = (pairs + PRIOR * share / share.sum()) / (pairs.sum(axis=1, keepdims=True) + PRIOR)
        member = np.unique(self.kind, return_index=True)[1]
        sides = np.zeros((2, CLASSES, CLASSES - 1))
        for kind, one in enumerate(member):
            path = slice(self.start[one], self.start[one] + self.depth[one])
            top = self.nodes[path] < CLASSES - 1
            sides[(self.sides[path][top] > 0).astype(int), kind, self.nodes[path][top]] = 1
        return np.concatenate([np.log((share @ sides[1]) / (share @ sides[0])).ravel(), self.odds]).astype(np.float32)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts as ids: inputs of each window, targets of its second half, and the text it is from.

    A text follows its own last id, which ends all texts.  -1 fills what lies outside.
    """
    seen, targets, owner = [], [], []
    for k, text in enumerate(texts):
        steps = -(-len(text) // STEP)
        wanted = np.full(steps * STEP, -1, np.int64)
        wanted[: len(text)] = text
        inputs = np.full((steps + 1) * STEP, -1, np.int64)
        inputs[STEP] = text[-1]
        inputs[STEP + 1: STEP + len(text)] = text[:-1]
        inputs = inputs.reshape(-1, STEP)
        seen.append(np.concatenate([inputs[:-1], inputs[1:]], axis=1))
        targets.append(wanted.reshape(-1, STEP))
        owner.append(np.full(steps, k))
    return np.concatenate(seen), np.concatenate(targets), np.concatenate(owner)


def flat(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def summed_rows(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys (below ``IDS``), and the sums of their rows of values."""
    keys = keys.astype(np.uint16)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first].astype(np.int64), np.add.reduceat(values[order], first, axis=0)


class AttentionModel:
    """The weights, rows of ``WIDTH`` numbers, and the tree with its counted odds."""

    def __init__(self, tree: Tree, odds: np.ndarray, weights: np.ndarray | None = None, seed: int = 1):
        self.tree, self.odds = tree, odds
        if weights is None:
            weights = np.random.default_rng(seed).normal(0, 0.1, (ROWS, WIDTH))
            weights[PARTS["node"]] = 0
        self.weights = weights.astype(np.float32)
        self.parts = {name: self.weights[rows] for name, rows in PARTS.items()}
        #: How many batches changed each row, and the optimiser's moments.
        self.changes = np.zeros(ROWS, np.int64)
        self.mean = np.zeros((ROWS - DENSE, WIDTH), np.float32)
        self.square, self.squares = np.zeros_like(self.mean), np.zeros(DENSE, np.float32)

    def _attend(self, seen: np.ndarray, targets: np.ndarray):
        """States from which the targets inside texts are predicted, and what the gradient needs."""
        p = self.parts
        x = p["embed"][seen] + p["place"]
        last = x[:, STEP:]
        q, k, v = last @ (p["query"] / np.float32(WIDTH ** 0.5)), x @ p["key"], x @ p["value"]
        fit = q @ k.transpose(0, 2, 1)
        fit += FUTURE
        fit += np.where(seen < 0, np.float32(-1e9), np.float32(0))[:, None, :]
        fit -= fit.max(axis=2, keepdims=True)
        np.exp(fit, out=fit)
        fit /= fit.sum(axis=2, keepdims=True)
        real = targets.ravel() >= 0
        return x, q, k, v, fit, flat(fit @ v + last)[real], real

    def _descend(self, state: np.ndarray, before: np.ndarray, aim: np.ndarray):
        """For every step to the targets: its node, the node's weights, log probability, and slope of the loss."""
        tree = self.tree
        depth = tree.depth[aim]
        first = np.cumsum(depth) - depth
        path = np.repeat(tree.start[aim] - first, depth) + np.arange(first[-1] + depth[-1] if len(aim) else 0)
        node, side = tree.nodes[path], tree.sides[path]
        rows = self.parts["node"][node]
        counted = np.where(node < CLASSES - 1, np.repeat(tree.kind[before] * (CLASSES - 1), depth), CLASSES * (CLASSES - 1)) + node
        fit = (np.einsum("nk,nk->n", np.repeat(state, depth, axis=0), rows) + self.odds[counted]) * side
        missed = np.exp(-np.maximum(fit, -80))
        return depth, first, node, rows, -np.log(1 + missed), -side * missed / (1 + missed)

    def log_probabilities(self, seen: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target's probability, 0 outside the texts."""
        out = np.zeros(targets.shape, np.float32)
        for at in range(0, len(seen), BATCH):
            part = slice(at, at + BATCH)
            *_, state, real = self._attend(seen[part], targets[part])
            if real.any():
                _, first, _, _, steps, _ = self._descend(state, seen[part, STEP:].ravel()[real], targets[part].ravel()[real])
                out[part].reshape(-1)[real] = np.add.reduceat(steps, first)
        return out

    def gradient(self, seen: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss of a batch, the rows of weights that it depends on, and its gradient by them."""
        p, slope = self.parts, np.zeros((ROWS - DENSE, WIDTH), np.float32)
        g = {name: slope[rows.start - DENSE:rows.stop - DENSE] for name, rows in PARTS.items() if rows.start >= DENSE}
        x, q, k, v, fit, state, real = self._attend(seen, targets)
        depth, first, node, rows, steps, d_steps = self._descend(state, seen[:, STEP:].ravel()[real], targets.ravel()[real])
        loss = -float(steps.sum()) / len(state)
        d_steps = (d_steps / np.float32(len(state)))[:, None]
        rows *= d_steps
        d_state = np.zeros((len(real), WIDTH), np.float32)
        d_state[real] = np.add.reduceat(rows, first, axis=0)
        nodes, d_nodes = summed_rows(node, np.repeat(state, depth, axis=0) * d_steps)
        d_state = d_state.reshape(-1, STEP, WIDTH)
        d_fit = d_state @ v.transpose(0, 2, 1)
        d_v = fit.transpose(0, 2, 1) @ d_state
        d_fit -= np.einsum("nqk,nqk->nq", d_fit, fit)[:, :, None]
        d_fit *= fit
        d_q, d_k = d_fit @ k / np.float32(WIDTH ** 0.5), d_fit.transpose(0, 2, 1) @ q
        g["query"][:] = flat(x[:, STEP:]).T @ flat(d_q)
        g["key"][:] = flat(x).T @ flat(d_k)
        g["value"][:] = flat(x).T @ flat(d_v)
        d_x = d_k @ p["key"].T + d_v @ p["value"].T
        d_x[:, STEP:] += d_state + d_q @ p["query"].T
        g["place"][:] = d_x.sum(axis=0)
        ids, d_ids = summed_rows(seen.ravel(), flat(d_x))
        return loss, np.concatenate([ids, nodes + PARTS["node"].start, np.arange(DENSE, ROWS)]), np.concatenate([d_ids, d_nodes, slope])

    def train(self, seen: np.ndarray, targets: np.ndarray, rate: float, batch: int = 64) -> None:
        """One pass over the windows, in the order given; later calls go on from it.

        Adam changes what every batch uses, Adagrad the rows of single ids and nodes.
        """
        for at in range(0, len(seen), batch):
            _, rows, slope = self.gradient(seen[at:at + batch], targets[at:at + batch])
            self.changes[rows] += 1
            steps = int(self.changes[-1])
            some, dense = rows[:DENSE - ROWS], slope[DENSE - ROWS:]
            slope = slope[:DENSE - ROWS]
            self.squares[some] += (slope * slope).mean(axis=1)
            self.weights[some] -= SPARSE_RATE * rate * slope / (np.sqrt(self.squares[some])[:, None] + 1e-6)
            self.mean += 0.1 * (dense - self.mean)
            self.square += 0.01 * (dense * dense - self.square)
            self.weights[DENSE:] -= rate * (self.mean / (1 - 0.9 ** steps)) / (np.sqrt(self.square / (1 - 0.99 ** steps)) + 1e-6)
