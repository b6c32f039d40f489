"""Linear piece counts against cutting off the longest piece again and again."""

from __future__ import annotations

import random

from netpulse.llm.subwords import tokenizer_file
from netpulse.llm.token_counts import PieceCounter, byte_pieces, count_pieces


def plain_count(word: bytes, pieces: set[bytes]) -> int:
    rest, count = b" " + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_counts_match_longest_match():
    rng = random.Random(1)
    for _ in range(60):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 25))}
        pieces |= {b" " + p for p in pieces if rng.random() < 0.5} | ({b" "} if rng.random() < 0.7 else set())
        counter = PieceCounter(sorted(pieces))
        for _ in range(200):
            word = bytes(rng.choices(b"abcd", weights=[9, 9, 9, 1], k=rng.randint(1, 12)))
            assert counter.count(word) == plain_count(word, pieces), (word, pieces)


def test_whole_texts(spark):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    pieces = set(byte_pieces(vocabulary))
    texts = [None, "", " \n", "The quick  brown fox\tjumps", "unbelievably überraschend 漢字", "antidisestablishmentarianism " * 9000, "The quick", "The quick"]
    docs = spark.createDataFrame([(i if i else None, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = sorted(map(tuple, count_pieces(docs, vocabulary).collect()), key=lambda r: r[0] or 0)
    words = [(t or "").encode().split() for t in texts]
    assert got == [(i or None, len(w), sum(plain_count(x, pieces) for x in w)) for i, w in enumerate(words)]
    assert count_pieces(docs.limit(0), vocabulary).count() == 0
