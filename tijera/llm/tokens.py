"""Tokenizing text columns in bulk with the vocabulary files of the `tokenizers` library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tijera.llm.text import list_of, text_buffers

# Text bytes to encode at once: the more, the more words recur among them.
BLOCK_BYTES = 16 << 20
# Different pieces of text that are encoded in one string.
JOINED_PIECES = 200

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# First bytes of characters beyond ASCII that keep their length when normalised and lower-cased: Latin-1 and Cyrillic letters.
_STEADY = np.isin(np.arange(256), [*range(0xC0), 0xC3, 0xD0, 0xD1])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Where a vocabulary file lies: in `folder`, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _visible_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible character ends at each place; of those beyond ASCII that may be white space, none counts."""
    second, third = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    return ~_SPACE[data[at - 1]] & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))


class Encoder:
    """Encodes many texts at once; a piece of text that recurs among them is encoded once.

    Texts are cut before white space that follows a visible character. The byte-pair vocabularies used here
    never build a token across such a place, so the ids of the pieces, joined, are the ids of the text. For the same
    reason many different pieces can be encoded as one string; which ids belong to which piece follows from the
    number of bytes that each token stands for. Names of special tokens within a text count as ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token.removesuffix(ending))  # a character stands for a byte
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.normalises = self.tokenizer.normalizer is not None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and how many belong to each; a null text has none."""
        data, offsets = text_buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        space = _SPACE[data]
        at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        cut = np.zeros(len(data) + 1, bool)
        cut[at[_visible_before(data, at)]] = True
        cut[offsets] = True
        begin = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(begin), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        ids, place = self._encode_pieces(pieces.dictionary)
        ids = ids.take(pa.array(place[pieces.indices.to_numpy()]))
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[np.searchsorted(begin, offsets)]).astype(np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of different pieces in an order of their own, and the place of each piece there."""
        data, offsets = text_buffers(pieces)
        joins = _SPACE[data[offsets[:-1]]] & _visible_before(data, offsets[1:])
        if self.normalises:
            joins &= np.logical_and.reduceat(_STEADY[data], offsets[:-1])
        order = np.argsort(~joins, kind="stable")
        data, offsets = text_buffers(pieces.take(pa.array(order)))
        joined = int(joins.sum())
        borders = [*range(0, joined, JOINED_PIECES), *range(joined, len(pieces) + 1)]
        raw, ends = data.tobytes(), offsets[borders].tolist()
        strings = [raw[a:b].decode() for a, b in zip(ends, ends[1:])]
        ids = []
        for k in range(0, len(strings), 100):  # the library's own results take far more memory than the ids
            ids += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(strings[k : k + 100], add_special_tokens=False)]
        alone = np.array([len(x) for x in ids[len(ids) - len(pieces) + joined :]], np.int64)
        ids = np.concatenate(ids)

        stands_for = np.cumsum(~_SPACE[data[: offsets[joined]]] if self.drops_space else np.ones(offsets[joined], bool))
        reached = np.cumsum(self.token_bytes[ids[: len(ids) - alone.sum()]])
        until = np.searchsorted(reached, stands_for[offsets[1 : joined + 1] - 1], side="left") + 1
        sizes = np.concatenate([np.diff(until, prepend=0), alone])
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        return list_of(pa.array(ids), sizes), place


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for the life of a worker."""
    return Encoder(path)
