"""Texts as words that a byte-level BPE tokenizer encodes one by one.

Such a tokenizer starts a new piece at every space that follows other text, so the ids of
a text are those of its words, each with the white space before it. Most words of a batch
repeat: they are told apart in Arrow, and only distinct ones are encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE = 32
# Bytes of text that are encoded in one call.
JOINED_BYTES = 1 << 14
# Bytes of text whose words are told apart together, which bounds a task's memory.
TEXT_BYTES = 1 << 22


def gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of many stretches of a flat array, one after the other."""
    steps = np.ones(int(sizes.sum()), np.int64)
    some = sizes > 0
    starts, sizes = starts[some].astype(np.int64), sizes[some]
    if len(starts):
        steps[0] = starts[0]
        steps[np.cumsum(sizes)[:-1]] = starts[1:] - starts[:-1] - sizes[:-1] + 1
    return np.cumsum(steps)


def bounded_slices(texts: pa.Array, most_bytes: int = TEXT_BYTES) -> Iterator[slice]:
    """The rows cut into slices of at most ``most_bytes`` of text, or a single row."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield slice(start, stop)
        start = stop


def _ends_in_text(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before ``at`` is surely no white space.

    ASCII and two-byte letters are known; of longer characters only those are, whose first
    byte no white space has. Others merely leave a word longer."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    return (one > SPACE) & (one < 127) | (one >= 128) & ((two >= 0xC3) & (two < 0xE0) | (two >= 128) & (two < 0xC0) & ((three == 0xE0) | (three > 0xE3)))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, and for each text and the end where its words begin.

    Null is an empty text. A word keeps the spaces before it; joined again, the words are
    the texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    spaces = np.flatnonzero(data[offsets[0] :] == SPACE) + offsets[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[spaces[(spaces > offsets[0]) & _ends_in_text(data, spaces)]] = True
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_binary(), max(len(cuts) - 1, 0), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(cuts, offsets)


def in_text_order(words: pa.DictionaryArray, firsts: np.ndarray, ids: np.ndarray, counts: np.ndarray, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` of the distinct words as the texts hold them, and each text's edges there.

    Each word has ``counts`` ids from ``starts`` on; by default they follow each other."""
    which = words.indices.to_numpy()
    starts = np.cumsum(counts) - counts if starts is None else starts
    edges = np.concatenate([[0], np.cumsum(counts[which])])
    return ids[gathered(starts[which], counts[which])], edges[firsts]


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The file's encoder, loaded once per process."""
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Ids of words by a byte-level BPE tokenizer file, as ``Tokenizer.encode`` gives them
    without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [token.content for token in special.values()]
        byte_of = _byte_characters()
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]
        # The bytes that each id stands for.
        self.pieces = pa.array([p.encode() if i in special else bytes(map(byte_of.__getitem__, p)) for i, p in enumerate(pieces)], pa.large_binary())
        self.piece_bytes = pc.binary_length(self.pieces).to_numpy()

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (large binary), one after the other, and how many each has.

        Words are joined for fewer calls where that changes nothing: text must end before
        the space that the next word starts with."""
        words = pa.concat_arrays([words])  # offsets from zero
        offsets, data = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1], np.frombuffer(words.buffers()[2] or b"", np.uint8)
        alone = offsets[1:] == offsets[:-1]
        if not alone.all():
            alone |= (data[np.minimum(offsets[:-1], len(data) - 1)] != SPACE) | ~_ends_in_text(data, offsets[1:])
        for content in self.special:
            alone |= pc.match_substring(words, content.encode()).to_numpy(zero_copy_only=False)
        single = [np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4") for w in words.filter(pa.array(alone)).to_pylist()]
        joined, ends = self._encode_joined(pa.concat_arrays([words.filter(pa.array(~alone))]))
        counts = np.zeros(len(words), np.int64)
        counts[alone], counts[~alone] = list(map(len, single)), np.diff(ends, prepend=0)
        ids = np.empty(counts.sum(), "<u4")
        of_single = np.repeat(alone, counts)
        ids[of_single], ids[~of_single] = np.concatenate([*single, np.zeros(0, "<u4")]), joined
        return ids, counts

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids begin and end."""
        words, firsts = split_words(texts)
        return in_text_order(words, firsts, *self.encode(words.dictionary))

    def bytes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and where each id's begin and end."""
        taken = self.pieces.take(pa.array(ids))
        return np.frombuffer(taken.buffers()[2] or b"", np.uint8), np.frombuffer(taken.buffers()[1], np.int64)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and where each word's ids end."""
        if not len(words):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        offsets, data = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1], words.buffers()[2].to_pybytes()
        cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + JOINED_BYTES, JOINED_BYTES)).clip(max=len(words)))
        texts = [data[a:b].decode() for a, b in zip(offsets[cuts[:-1]], offsets[cuts[1:]])]
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, "<u4") for t in texts])
        return ids, np.searchsorted(np.cumsum(self.piece_bytes[ids]), offsets[1:]) + 1


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable Latin-1
    for itself, the others in order from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
