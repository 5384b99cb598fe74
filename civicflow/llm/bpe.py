"""Byte-level BPE by speculation and verification.

BPE merges the pair of neighbours that was learnt first until none is left. Most
words end as the tokens that a greedy longest match finds, so those are proposed for
all words at once. A proposal is right exactly when no merge across a border between
two of its tokens would have come before the merges that made them. That is tested
for all distinct pairs of neighbours at once; only words with a failing pair are merged
step by step.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import pre_tokenizers

#: Stands for "no such token" and for merges that never happen.
NONE, NEVER = -1, 1 << 40

#: How byte-level BPE splits a text into words. Libraries disagree on the class of some
#: rare characters, so texts beyond ``COMMON`` are split by the tokenizers library.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
COMMON = re.compile("[\0-\u052f\u2010-\u2027]*")


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in
    order, as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and added tokens of a tokenizers JSON file of the byte-level kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, model = spec["pre_tokenizer"] or {}, spec["model"]
        if ((model["type"], before.get("type"), before.get("add_prefix_space"), spec["normalizer"])
                != ("BPE", "ByteLevel", False, None) or model.get("dropout") or model.get("ignore_merges")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer without a prefix space")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that also take the text around them")
        self._split_any = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: Regular expression of the added tokens, longer ones first.
        self.added_pattern = "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))

        byte = _bytes_of_characters()
        ids = {token: i for token, i in model["vocab"].items() if token not in self.added}
        size = max([*ids.values(), *self.added.values()]) + 1
        text = [b""] * size
        for token, i in ids.items():
            text[i] = bytes(map(byte.__getitem__, token))
        for token, i in self.added.items():
            text[i] = token.encode()
        self.lengths = np.array([len(x) for x in text])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(text), np.uint8)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array([ids[x] for x in side], np.int64) for side in
                             ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self._made = made
        keys = left << 32 | right
        order = np.argsort(keys)
        self._pairs, self._pair_ranks = keys[order], order
        self.left, self.right = np.full(size, NONE), np.full(size, NONE)
        self.rank = np.full(size, -1)
        self.left[made], self.right[made], self.rank[made] = left, right, np.arange(len(made))
        # only tokens that merging their own bytes gives may be proposed
        sound = np.ones(size, bool)
        sound[made] = ((np.bincount(made, minlength=size)[made] == 1)
                       & (np.maximum(self.rank[left], self.rank[right]) < self.rank[made])
                       & self.compatible(left, right, self.rank[made]))
        for i in made[np.argsort(self.rank[made])].tolist():
            if sound[i]:
                sound[i] = sound[self.left[i]] and sound[self.right[i]]
        #: The token of each single byte.
        self._single = np.full(256, NONE)
        for character, b in byte.items():
            self._single[b] = ids[character]
        self.whole = {text[i]: i for i in ids.values() if sound[i]}
        self._grow(self.whole)

    def _grow(self, tokens: dict[bytes, int]) -> None:
        """The tokens as a tree of bytes: edges (node, byte) in order, with the node that
        each leads to and the token that ends there."""
        edges: dict[int, int] = {}
        ends = {}
        for token, i in tokens.items():
            node = 0
            for c in token:
                node = edges.setdefault(node << 8 | c, len(edges) + 1)
            ends[node] = i
        keys = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(keys)
        self._edges, self._next = keys[order], order + 1
        self._ends = np.full(len(edges) + 1, NONE)
        self._ends[list(ends)] = list(ends.values())

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When the neighbours a and b merge, NEVER if they don't."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge across the border of a | b comes before ``until``.

        Goes back in time: of the two tokens at the border, the one made later falls
        into its parts again. What then lies at the border could have merged until that
        moment. The left pair of equal ones merges first, so a tie stops a merge only
        when the left token is the one that was made.
        """
        a, b = a.copy(), b.copy()
        until = np.broadcast_to(np.asarray(until, np.int64), a.shape).copy()
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        while len(at):
            fits = self.merge_rank(a, b) >= until
            good[at[~fits]] = False
            on_left = self.rank[a] > self.rank[b]
            made = np.where(on_left, self.rank[a], self.rank[b])
            more = fits & (made >= 0)
            at, on_left, made, a, b = at[more], on_left[more], made[more], a[more], b[more]
            until = np.where(on_left, made, made + 1)
            a, b = np.where(on_left, self.right[a], a), np.where(on_left, b, self.left[b])
        return good

    def longest(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of the words [begin, end): tokens word by word, and the
        word of each."""
        tokens, words = [], []
        word, at = np.arange(len(begins)), begins.copy()
        while len(word):
            found, size = np.full(len(word), NONE), np.zeros(len(word), np.int64)
            live, node, depth = np.arange(len(word)), np.zeros(len(word), np.int64), 0
            while len(live):
                live, node = self._step(data, at, ends[word], live, node, depth)
                depth += 1
                token = self._ends[node]
                hit = token != NONE
                found[live[hit]], size[live[hit]] = token[hit], depth
            tokens.append(found)
            words.append(word)
            at = at + size
            more = at < ends[word]
            word, at = word[more], at[more]
        if not tokens:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        words = np.concatenate(words)
        order = np.argsort(words, kind="stable")
        return np.concatenate(tokens)[order], words[order]

    def _step(self, data, at, ends, live, node, depth):
        inside = at[live] + depth < ends[live]
        live, node = live[inside], node[inside]
        key = node << 8 | data[at[live] + depth]
        edge = np.minimum(np.searchsorted(self._edges, key), len(self._edges) - 1)
        known = self._edges[edge] == key
        return live[known], self._next[edge[known]]

    def merged(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of the words [begin, end): their tokens, and the word of each.

        Every round carries out the earliest merge of every word, from left to right.
        """
        sizes = ends - begins
        word = np.repeat(np.arange(len(begins)), sizes)
        total = np.cumsum(sizes)
        token = self._single[data[np.repeat(begins - total + sizes, sizes) + np.arange(len(word))]]
        done_tokens, done_words = [], []

        def ranks(at):
            """Of the pairs that begin at these places."""
            to = np.minimum(at + 1, len(token) - 1)
            return np.where((word[at] == word[to]) & (to > at), self.merge_rank(token[at], token[to]), NEVER)

        rank = ranks(np.arange(len(token)))
        while len(token):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            least = np.minimum.reduceat(rank, starts)
            spread = np.repeat(least, np.diff(starts, append=len(token)))
            live = spread < NEVER
            if not live.all():
                done_tokens.append(token[~live])
                done_words.append(word[~live])
                token, word, rank, spread = token[live], word[live], rank[live], spread[live]
            at = np.flatnonzero(rank == spread)
            if not len(at):
                continue
            # of overlapping pairs, as in a run of equal tokens, every second one merges
            new_run = np.concatenate([[True], np.diff(at) > 1])
            run_start = np.maximum.accumulate(np.where(new_run, at, 0))
            at = at[(at - run_start) % 2 == 0]
            token[at] = self._made[rank[at]]
            keep = np.ones(len(token), bool)
            keep[at + 1] = False
            token, word, rank = token[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            touched = np.union1d(at, np.maximum(at - 1, 0))
            rank[touched] = ranks(touched)
        if not done_tokens:
            return token, word
        words = np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        return np.concatenate(done_tokens)[order], words[order]

    def _split(self, text: str) -> list[bytes]:
        if COMMON.fullmatch(text):
            return [word.encode() for word in WORDS.findall(text)]
        data, out, at = text.encode(), [], 0
        for word, _ in self._split_any(text):  # written with one character for every byte
            out.append(data[at:at + len(word)])
            at += len(word)
        return out

    def encode(self, texts: list[bytes], apart: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the texts one after another, and the number of tokens of each.
        ``apart=False`` is faster, for texts that split into words at their borders also
        when they are joined."""
        joined = b"".join(texts)
        pieces = [word for text in (texts if apart else [joined]) for word in self._split(text.decode())]
        known = self.whole.get
        first = np.array([known(piece, NONE) for piece in pieces], np.int64)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        rest = np.flatnonzero(first == NONE)
        data = np.frombuffer(joined, np.uint8)
        tokens, word = self.longest(data, begins[rest], ends[rest])
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(tokens[inner] << 32 | tokens[inner + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        bad = np.unique(word[inner[~good]])
        stay = ~np.isin(word, bad)
        exact, exact_word = self.merged(data, begins[rest[bad]], ends[rest[bad]])

        where = np.concatenate([np.flatnonzero(first != NONE), rest[word[stay]], rest[bad[exact_word]]])
        ids = np.concatenate([first[first != NONE], tokens[stay], exact])
        order = np.argsort(where, kind="stable")
        text_ends = np.cumsum([len(x) for x in texts])
        text = np.searchsorted(text_ends, begins[where[order]], side="right")
        return ids[order].astype(np.int32), np.bincount(text, minlength=len(texts))

    def parts(self, text: str) -> list[str]:
        """A text cut at its added tokens, which are parts of their own."""
        return [part for part in re.split(f"({self.added_pattern})", text) if part] if self.added else [text] if text else []

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the tokens one after another."""
        sizes = self.lengths[ids]
        total = np.cumsum(sizes)
        return self.bytes[np.repeat(self.begins[ids] - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, read once per Python worker."""
    return Vocabulary(path)
