"""Token tables: exact round trips, and the same ids as encoding each text at once."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from netpulse.llm import subwords, token_store
from netpulse.llm.subwords import encoder, tokenizer_file
from netpulse.session import fresh_dir

VOCABULARY = tokenizer_file("byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(VOCABULARY)
AS_TEXT = Tokenizer.from_file(VOCABULARY)
AS_TEXT.encode_special_tokens = True
TEXTS = st.text(alphabet=st.one_of(st.sampled_from([*" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 \u200b'sab1!é漢<|>"]), st.characters(codec="utf-8")))
MARKED = st.lists(st.one_of(TEXTS, st.just("<|endoftext|>"), st.just(" <|endoftext|>"))).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(MARKED, min_size=1, max_size=5))
def test_word_by_word_is_the_same_as_at_once(texts):
    for plain, own in ((PLAIN, encoder(VOCABULARY)), (AS_TEXT, encoder(VOCABULARY, True))):
        got = [np.frombuffer(found, "<u4").tolist() for found in own.encode_all(texts)]
        assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_special_tokens_and_a_full_memory(monkeypatch):
    assert np.frombuffer(encoder(VOCABULARY).encode("a <|endoftext|> b"), "<u4").tolist() == [64, 220, 50256, 275]
    monkeypatch.setattr(subwords, "MEMORY", 3)
    own = subwords.SubwordEncoder(VOCABULARY)
    for text in ("one two three four five", "five four", "two one  one", "x  "):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("high", [1, 200, 70_000, 20_000_000])
@pytest.mark.parametrize("count", [0, 1, 3, 4, 1001, 80_000])
def test_ids_round_trip(high, count):
    ids = (np.random.default_rng(count).random(count) ** 3 * high).astype("<u4")
    assert (token_store.decode_ids(*token_store.encode_ids(ids), count) == ids).all()


@pytest.mark.parametrize("together", [20, 1 << 22])
def test_table_round_trip(spark, monkeypatch, together):
    monkeypatch.setattr(token_store, "ENCODED_BYTES", together)
    texts = [None, "", "one", " two  spaces\n\n", "long text " * 30_000, "ünï 漢字", "same", "same"]
    rows = [(7 * (5 - i), t, "clash", 1) for i, t in enumerate(texts)] + [(35, None, "repeated", 2), (None, "no id", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, first int").repartition(3)
    path = fresh_dir(spark, "test-tokens")
    token_store.write_token_table(docs, path, VOCABULARY)
    got = sorted(token_store.read_token_table(spark, path).collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in got] == [r[0] for r in want]
    at = 0
    for r, (_, text, *_) in zip(got, want, strict=True):
        ids = PLAIN.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (at, len(ids))
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        at += len(ids)
    crc = {r.start: r.ids_crc32 for r in token_store.token_digests(docs, VOCABULARY).collect()}
    assert crc == {r.start: zlib.crc32(r.tokens) for r in got}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_store.token_digests(docs, VOCABULARY).count() == 0
