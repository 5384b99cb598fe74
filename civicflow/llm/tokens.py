"""Token ids of whole Arrow text columns from a byte-level BPE tokenizer file.

Byte-level BPE never joins a word with the white space behind it, so a text is the
sequence of its chunks: white space and the word that follows. Most chunks have
been seen before; only new ones are encoded, the others are looked up by their hash.
tiktoken applies the vocabulary several times faster than the tokenizers library; texts
with rare characters, which the two may split differently, are encoded by ``bpe``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from civicflow.llm import words as W
from civicflow.llm.bpe import COMMON, WORDS, Vocabulary, vocabulary

#: Chunks remembered per Python worker.
REMEMBERED = 1_000_000

#: White space outside ASCII, which can run on across a chunk's border.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def same_vocabulary(known: Vocabulary) -> tiktoken.Encoding:
    """tiktoken's encoding of the same tokens, without the added ones."""
    text, added = known.bytes.tobytes(), set(known.added.values())
    ranks = {text[a:a + n]: i for i, (a, n) in enumerate(zip(known.begins.tolist(), known.lengths.tolist())) if i not in added}
    return tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})


class ColumnTokenizer:
    #: New chunks encoded at once.
    AT_ONCE = 4096

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self.prepare()
        #: What can run on across a chunk's border.
        self.across = "|".join(filter(None, [_WIDE_SPACE, self.vocabulary.added_pattern]))
        self.hasher = W.Hasher(3)
        self.places: dict[int, int] = {}
        # ids of the remembered chunks one after another, and where each begins
        self.ids, self.used = np.empty(1 << 16, np.int32), 0
        self.begins, self.sizes = np.empty(1 << 16, np.int64), np.empty(1 << 16, np.int32)

    def prepare(self) -> None:
        self.encoding = same_vocabulary(self.vocabulary)

    def encode(self, chunks: list[bytes], apart: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks one after another, and the number of ids of each. Without
        ``apart`` the joined chunks must split at their borders."""
        text = b"".join(chunks).decode()
        if not COMMON.fullmatch(text):
            return self.vocabulary.encode(chunks, apart)
        if apart and len(chunks) > 1:
            parts = [self.encode([x])[0] for x in chunks]
            return np.concatenate(parts), np.array([len(x) for x in parts])
        ids = self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        ends = np.searchsorted(np.cumsum(self.vocabulary.lengths[ids]), np.cumsum([len(x) for x in chunks])) + 1
        return ids, np.diff(ends, prepend=0)

    def _learn(self, hashes: list[int], chunks: list[bytes]) -> None:
        joined, alone = [], []
        for i, x in enumerate(chunks):
            (joined if x[:1].isspace() and not x.decode()[-1].isspace() else alone).append(i)
        # between chunks that begin with white space and end without, a text splits anyway
        for group, apart in [(x[k:k + self.AT_ONCE], x is alone)
                             for x in (joined, alone) for k in range(0, len(x), self.AT_ONCE)]:
            new, sizes = self.encode([chunks[i] for i in group], apart)
            n, first = len(group), len(self.places)
            while self.used + len(new) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            while first + n > len(self.begins):
                self.begins = np.concatenate([self.begins, np.empty_like(self.begins)])
                self.sizes = np.concatenate([self.sizes, np.empty_like(self.sizes)])
            self.ids[self.used:self.used + len(new)] = new
            self.begins[first:first + n] = self.used + np.cumsum(sizes) - sizes
            self.sizes[first:first + n] = sizes
            self.used += len(new)
            self.places.update(zip([hashes[i] for i in group], range(first, first + n)))

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in row order, and the number of ids of each row; null counts as
        empty. Columns should hold a few megabytes at most (see ``words.slices``)."""
        if len(self.places) > REMEMBERED:
            self.places.clear()
            self.used = 0
        data, offsets = W.buffers(column)
        _, ends, first = W.word_spans(data, offsets)
        # a chunk begins where the one before ends; white space behind a row's last word is one too
        stops = np.insert(ends, first[1:], offsets[1:])
        row = np.repeat(np.arange(len(column)), np.diff(first) + 1)
        starts = np.concatenate([offsets[:1], stops[:-1]])
        some = stops > starts
        starts, stops, row = starts[some], stops[some], row[some]
        hashes, where, back = np.unique(self.hasher.ranges(data, starts, stops), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.places]
        if new:
            raw = data.data
            self._learn([keys[i] for i in new],
                        [bytes(raw[a:b]) for a, b in zip(starts[where[new]].tolist(), stops[where[new]].tolist())])
        place = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))[back]
        sizes = self.sizes[place].astype(np.int64)
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.begins[place] - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]
        counts = np.bincount(row, weights=sizes, minlength=len(column)).astype(np.int64)
        whole = pc.match_substring_regex(column.fill_null(""), self.across).to_numpy(zero_copy_only=False)
        if whole.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(whole):
                parts[i] = self._encode_whole(column[i].as_py())
            counts = np.array([len(x) for x in parts], np.int64)
            ids = np.concatenate(parts)
        return ids, counts

    def _encode_whole(self, text: str) -> np.ndarray:
        added = self.vocabulary.added
        return np.concatenate([np.array([added[part]], np.int32) if part in added else self.encode([part.encode()])[0]
                               for part in self.vocabulary.parts(text)])


@lru_cache(maxsize=2)
def column_tokenizer(kind: type[ColumnTokenizer], path: str) -> ColumnTokenizer:
    """The tokenizer of a file, with what it remembers, kept as long as the Python worker."""
    return kind(path)
