"""SimHash components against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from netpulse.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, _id string"


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    grams = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, distance):
    root = {i: i for i in range(len(ids))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    return {x: min(g) for g in groups.values() for x in g}


def made_up_texts():
    """Invented sentences: random ones, copies with small edits, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n\t", "one", "One", "one two", "Ünï côde  a\x0bb", "x " * 5000]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    return texts


def test_components_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i * 3, t, "clash", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    want = plain_components([r[0] for r in rows], prints, 4)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == {r[0]: p for r, p in zip(rows, prints)}
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5])
@pytest.mark.parametrize("block", [1 << 15, 1 << 21])
def test_ball_links_connect_all_close_fingerprints(distance, block, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANT_BLOCK", block)
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(12)]
    for p in list(prints):
        for bits in range(1, 7):
            prints.append(p := p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    prints = np.unique(np.array(prints, np.uint64))
    pairs = [simhash.colliding(prints, pattern, 3, distance) for pattern in range(8)]
    left, right = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    assert (np.bitwise_count(prints[left] ^ prints[right]) <= distance).all()
    root = np.arange(len(prints))
    node, least = simhash.spanning_links(len(prints), left, right)
    root[node] = least
    want = plain_components(list(range(len(prints))), [int(p) for p in prints], distance)
    assert dict(enumerate(root.tolist())) == want


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "A b c d e"), (None, "z y"),
                                  (3, None), (4, "")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_components(docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (2, 1), (3, 3), (4, 3), (None, 1), (None, None)]
    kept = sorted((r.doc_id for r in simhash.drop_near_duplicates(docs).collect()), key=str)
    assert kept == [1, 3, None, None]
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).columns == ["doc_id", "text"]
