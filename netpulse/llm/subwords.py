"""Fast exact encoding of whole texts with a byte-level subword vocabulary.

Byte-level vocabularies cut a text before they merge, and always between a
character that isn't white space and one that is.  So a text's ids are those of
its words one after the other, each with the white space before it, and words
that were seen before need no new work.  Words are found and told apart for many
texts at once, in Arrow's buffers; Python only handles each distinct word.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

#: The characters with the Unicode property White_Space.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: For every byte whether it is white space by itself, and the others' UTF-8 bytes as numbers.
IS_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACE if ord(c) < 128])
WIDE_SPACES = {size: [int.from_bytes(c.encode()) for c in SPACE if len(c.encode()) == size] for size in (2, 3)}
#: Words remembered by one Python worker before it starts afresh.
MEMORY = 700_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes of texts that begin at ``texts``.

    A word begins with its text, or with an ASCII space after a character that isn't white.
    """
    blank = IS_SPACE[data]
    at = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    wide = np.flatnonzero(data[at - 1] >= 128)
    last = [data[np.maximum(at[wide] - back, 0)].astype(np.int64) << 8 * (back - 1) for back in (1, 2, 3)]
    white = np.isin(last[0] + last[1], WIDE_SPACES[2]) | np.isin(sum(last), WIDE_SPACES[3])
    begins = np.zeros(len(data), bool)
    begins[np.delete(at, wide[white])] = begins[texts] = True
    return np.flatnonzero(begins)


class SubwordEncoder:
    """Texts to subword ids, as little-endian unsigned 32-bit integers.

    Special tokens that are spelled out in a text get their own ids, as the
    vocabulary's plain encoder does it, or with ``special_as_text`` those of their letters.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(piece) for piece in vocabulary]  # a character for each byte

    def _learn(self, new: list[bytes]) -> None:
        """Encode words: in one text those that can follow each other in any order, the others alone."""
        joined, alone = [], []
        for word in new:
            (joined if IS_SPACE[word[0]] and word[-1] < 128 and not IS_SPACE[word[-1]] else alone).append(word)
        whole, *single = self.tokenizer.encode_batch_fast([b"".join(joined).decode(), *map(bytes.decode, alone)], add_special_tokens=False)
        ids = np.array(whole.ids, "<u4")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(list(map(len, joined)))) * 4 + 4
        data, start = ids.tobytes(), 0
        for word, end in zip(joined, ends.tolist()):
            self.known[word], start = data[start:end], end
        self.known.update((word, np.array(found.ids, "<u4").tobytes()) for word, found in zip(alone, single))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; the words that are new to this process are encoded together."""
        parts = [(text or "").encode() for text in texts]
        ends = np.cumsum([len(p) for p in parts])
        if not len(ends) or not ends[-1]:
            return [b""] * len(parts)
        data = b"".join(parts)
        starts = np.concatenate([[0], ends[:-1]])
        begin = word_starts(np.frombuffer(data, np.uint8), starts[starts < ends])
        spans = pa.py_buffer(np.append(begin, len(data)).astype(np.int64))
        found = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, spans, pa.py_buffer(data)]).dictionary_encode()
        words = found.dictionary.to_pylist()
        if len(self.known) > MEMORY:
            self.known.clear()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        pieces = [self.known[w] for w in words]
        size = np.array([len(p) // 4 for p in pieces])
        which = found.indices.to_numpy()
        until = np.cumsum(size[which])
        # Each word's ids are copied from where those of its kind lie.
        shift = (np.cumsum(size) - size)[which] - (until - size[which])
        ids = np.frombuffer(b"".join(pieces), "<u4")[np.arange(until[-1]) + np.repeat(shift, size[which])].tobytes()
        cuts = (np.append(0, until)[np.searchsorted(begin, np.append(starts, len(data)))] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]


@cache
def encoder(path: str, special_as_text: bool = False) -> SubwordEncoder:
    """The encoder of this Python process for a vocabulary file."""
    return SubwordEncoder(path, special_as_text)
