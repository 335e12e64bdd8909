"""Byte-level BPE by speculation: propose the longest pieces, check neighbours, merge only failures.

A greedy pass proposes for each word the longest vocabulary piece at every position. A sequence of
pieces is what merging in rank order gives exactly when that holds for every adjacent pair, so all
pairs of all words are checked at once with array operations, and only the words with a failing pair
go through exact merging.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How byte-level BPE vocabularies split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct words remembered by one worker before it starts over; only speed depends on it.
REMEMBERED = 300_000

#: Bytes of text handled at once.
SLICE_BYTES = 2 << 20

#: Words up to this many bytes merge together in arrays, longer ones one by one through a queue.
SHORT_WORD = 200

_NEVER = np.iinfo(np.int64).max


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Pieces and merge ranks of a byte-level BPE vocabulary in the `tokenizers` JSON format."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        byte_of = _byte_of_character()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces: list[bytes] = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for text, i in ids.items():
            if text not in self.special:
                self.pieces[i] = bytes(byte_of[c] for c in text)
        for text, i in self.special.items():
            self.pieces[i] = text.encode()
        self.id_of_byte = [ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in reversed([*enumerate(merges)])}
        size = len(self.pieces)
        self._rank = np.full(size, -1, dtype=np.int64)
        self._left, self._right = np.arange(size), np.arange(size)
        for (a, b), (rank, made) in reversed(self.merges.items()):
            if self._rank[made] < 0:
                self._rank[made], self._left[made], self._right[made] = rank, a, b
        self._pairs = pd.Index([(a << 32) | b for a, b in self.merges], dtype=np.int64)
        self._pair_ranks = np.array([r for r, _ in self.merges.values()] + [_NEVER], dtype=np.int64)
        self._pair_makes = np.array([m for _, m in self.merges.values()] + [-1], dtype=np.int64)

        made = np.flatnonzero(self._rank >= 0)
        made = made[self.compatible(self._left[made], self._right[made], self._rank[made])]
        self._build_tree({self.pieces[i]: i for i in made.tolist()})

    def _build_tree(self, pieces: dict[bytes, int]) -> None:
        """Number every prefix of a piece; `_steps` finds a prefix from a shorter one and a byte."""
        number = {bytes([b]): b for b in range(256)}
        steps, piece_at = [], [*self.id_of_byte]
        for piece, i in pieces.items():
            for end in range(2, len(piece) + 1):
                if piece[:end] not in number:
                    number[piece[:end]] = len(piece_at)
                    steps.append(number[piece[: end - 1]] * 256 + piece[end - 1])
                    piece_at.append(-1)
            piece_at[number[piece]] = i
        self._steps, self._piece_at = pd.Index(steps, dtype=np.int64), np.array(piece_at, dtype=np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair's merge, -1 for pairs that never merge."""
        return self._pairs.get_indexer((left << 32) | right)

    def compatible(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether merging leaves the border between two adjacent pieces alone, before rank `until`.

        The later of the two pieces' merges is undone step by step. The border would have been
        crossed if the symbols that face each other merge before either grows away from the border.
        """
        x, y = np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)
        x_ends, y_ends = np.full(len(x), until, dtype=np.int64), np.full(len(x), until, dtype=np.int64)
        good, open_ = np.ones(len(x), dtype=bool), np.arange(len(x))
        first = not np.isscalar(until)
        while len(open_):
            a, b = x[open_], y[open_]
            merges_at = self._pair_ranks[self._pair(a, b)]
            crossed = (merges_at < x_ends[open_]) & ((merges_at < y_ends[open_]) if first else (merges_at <= y_ends[open_]))
            crossed &= merges_at != _NEVER
            good[open_[crossed]] = False
            first = False
            undo_left = self._rank[a] > self._rank[b]
            i, j = open_[undo_left], open_[~undo_left]
            x_ends[i], x[i] = self._rank[x[i]], self._right[x[i]]
            done = self._rank[y[j]] < 0
            y_ends[j], y[j] = self._rank[y[j]], self._left[y[j]]
            keep = np.ones(len(open_), dtype=bool)
            keep[np.flatnonzero(~undo_left)[done]] = False
            open_ = open_[keep & ~crossed]
        return good

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE of one word: always the lowest-ranked adjacent pair, the leftmost first."""
        symbols = [self.id_of_byte[b] for b in word]
        after, before = [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        merges, end = self.merges, len(symbols)
        queue = [(m[0], i, m[1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if (m := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            rank, i, made = heapq.heappop(queue)
            j = after[i]
            if symbols[i] < 0 or j == end or merges.get((symbols[i], symbols[j])) != (rank, made):
                continue
            symbols[i], symbols[j], after[i] = made, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
                if m := merges.get((made, symbols[after[i]])):
                    heapq.heappush(queue, (m[0], i, m[1]))
            if before[i] >= 0 and (m := merges.get((symbols[before[i]], made))):
                heapq.heappush(queue, (m[0], before[i], m[1]))
        return [s for s in symbols if s >= 0]

    def merge_many(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE of many short words at once: each round merges one pair in every unfinished word."""
        symbols = np.array(self.id_of_byte, dtype=np.int64)[data]
        word = np.repeat(np.arange(len(sizes)), sizes)
        never = len(self._pair_ranks) - 1
        at = np.full(len(symbols), never)
        same = np.flatnonzero(word[:-1] == word[1:])
        at[same] = self._pair(symbols[same], symbols[same + 1]) % (never + 1)
        finished = []
        while len(word):
            ranks = self._pair_ranks[at]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            lowest_here = np.repeat(lowest, np.diff(starts, append=len(word)))
            over = lowest_here == _NEVER
            finished.append((word[over], symbols[over]))
            hits = np.flatnonzero((ranks == lowest_here) & ~over)
            hits = hits[np.diff(word[hits], prepend=-1) > 0]
            symbols[hits] = self._pair_makes[at[hits]]
            over[hits + 1] = True
            moved = np.cumsum(~over) - 1
            symbols, word, at, hits = symbols[~over], word[~over], at[~over], moved[hits]
            at[hits] = never
            for i in (hits[hits + 1 < len(word)], hits[hits > 0] - 1):
                i = i[word[i] == word[i + 1]]
                at[i] = self._pair(symbols[i], symbols[i + 1]) % (never + 1)
        word, symbols = (np.concatenate(x) for x in zip(*finished, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(sizes))

    def propose(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut words greedily into their longest pieces; returns the pieces and how many each word has."""
        ends = np.cumsum(sizes)
        room = np.repeat(ends, sizes) - np.arange(len(data))
        piece, length = np.array(self.id_of_byte, dtype=np.int64)[data], np.ones(len(data), dtype=np.int64)
        at, node, depth = np.flatnonzero(room > 1), data[room > 1].astype(np.int64), 1
        while len(at):
            step = self._steps.get_indexer(node * 256 + data[at + depth])
            at, node, depth = at[step >= 0], step[step >= 0] + 256, depth + 1
            ends_here = self._piece_at[node] >= 0
            piece[at[ends_here]], length[at[ends_here]] = self._piece_at[node[ends_here]], depth
            longer = room[at] > depth
            at, node = at[longer], node[longer]
        taken = np.zeros(len(data) + 1, dtype=bool)
        at, until = (ends - sizes)[sizes > 0], ends[sizes > 0]
        while len(at):
            taken[at] = True
            at = at + length[at]
            at, until = at[at < until], until[at < until]
        count = np.concatenate([[0], np.cumsum(taken)])
        return piece[taken[:-1]], count[ends] - count[ends - sizes]

    def pieces_inside(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece that occurs anywhere inside one of the words."""
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
        starts, ends = [np.arange(len(data))], [np.arange(len(data)) + 1]
        pieces = [np.array(self.id_of_byte, dtype=np.int64)[data]]
        at, node, depth = np.flatnonzero(room > 1), data[room > 1].astype(np.int64), 1
        while len(at):
            step = self._steps.get_indexer(node * 256 + data[at + depth])
            at, node, depth = at[step >= 0], step[step >= 0] + 256, depth + 1
            whole = self._piece_at[node] >= 0
            starts.append(at[whole])
            ends.append(at[whole] + depth)
            pieces.append(self._piece_at[node[whole]])
            longer = room[at] > depth
            at, node = at[longer], node[longer]
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(pieces)

    def encode_words(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (matches of `WORD_PATTERN`) in order, and how many each word has."""
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        bytes_in = np.fromiter(map(len, raw), np.int64, len(raw))
        ids, sizes = self.propose(data, bytes_in)
        word = np.repeat(np.arange(len(raw)), sizes)
        inside = np.flatnonzero(word[:-1] == word[1:])
        pairs, which = np.unique((ids[inside] << 32) | ids[inside + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failed = np.unique(word[inside[~good[which]]])
        if not len(failed):
            return ids, sizes
        short = failed[bytes_in[failed] <= SHORT_WORD]
        starts = np.cumsum(bytes_in) - bytes_in
        merged, merged_sizes = self.merge_many(take_ranges(data, starts[short], bytes_in[short]), bytes_in[short])
        long = failed[bytes_in[failed] > SHORT_WORD].tolist()
        exact = [self.merge(raw[i]) for i in long]
        all_ids = np.concatenate([ids, merged, *(np.array(x, dtype=np.int64) for x in exact)])
        starts = np.cumsum(sizes) - sizes
        starts[short], sizes[short] = len(ids) + np.cumsum(merged_sizes) - merged_sizes, merged_sizes
        long_sizes = np.array([len(x) for x in exact], dtype=np.int64)
        starts[long], sizes[long] = len(ids) + len(merged) + np.cumsum(long_sizes) - long_sizes, long_sizes
        return take_ranges(all_ids, starts, sizes), sizes


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def take_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `values[start : start + size]` of every range."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point, as the word pattern tells them apart."""
    everything = "".join(map(chr, range(0x110000)))
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, everything):
            kinds[run.start() : run.end()] = kind
    return kinds


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and code point of every character of UTF-8 text."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    points = lead.astype(np.uint32)
    if len(at) == len(data):
        return at, points
    for low, high, extra in ((0xC0, 0xE0, 1), (0xE0, 0xF0, 2), (0xF0, 0x100, 3)):
        here = np.flatnonzero((lead >= low) & (lead < high))
        value = points[here] & (0x3F >> extra)
        for i in range(1, extra + 1):
            value = (value << 6) | (data[at[here] + i] & 0x3F)
        points[here] = value
    return at, points


def word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Byte position where each match of `WORD_PATTERN` starts, for many texts lying end to end.

    A space joins the word after it; of other white space in a row, the last character before a word
    stands alone. Contractions count only where no space was joined to their apostrophe.
    """
    at, points = _characters(data)
    kind = _kinds()[points]
    first = np.zeros(len(at) + 1, dtype=bool)
    first[np.searchsorted(at, text_starts)] = True
    first[-1] = True
    space = kind == _SPACE
    before, after = np.roll(space, 1), np.roll(space, -1)
    changed = np.diff(kind, prepend=255) != 0
    joined = np.roll(points == 0x20, 1) & ~space & ~first[:-1]
    last_space = space & ~after & ~first[1:]
    start = first[:-1] | last_space | (changed & ~joined)
    start &= ~(space & before & ~first[:-1] & ~last_space)

    marks = np.flatnonzero((points == 0x27) & start)
    padded, ends = np.concatenate([points, np.zeros(3, np.uint32)]), np.concatenate([first, np.ones(3, dtype=bool)])
    one, two = padded[marks + 1] * ~ends[marks + 1], padded[marks + 2] * ~ends[marks + 2] * ~ends[marks + 1]
    short = np.isin(one, [*map(ord, "stmd")])
    long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
    for found, size in ((marks[short], 2), (marks[long], 3)):
        start[found + 1] = False
        following = found[found + size < len(at)] + size
        letters = following[(kind[following] == _LETTER) & ~first[following]]
        start[letters] = True
    return at[start]


def cut_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of a batch, the number of each word in order, and how many words each text has."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    starts = word_starts(data, ends[:-1][np.diff(ends) > 0])
    cuts = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    cut = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, cuts, pa.py_buffer(data)])
    coded = cut.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.diff(np.searchsorted(starts, ends))


class Encoder:
    """Encodes batches of whole texts; each distinct word is encoded once and then remembered."""

    def __init__(self, vocab: Vocabulary) -> None:
        self._vocab = vocab
        self._pattern = regex.compile(WORD_PATTERN)
        self._special = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")") if vocab.special else None
        self._forget()

    def _forget(self) -> None:
        special = self._vocab.special
        self._number = {text.encode(): i for i, text in enumerate(special)}
        self._ids = np.array([*special.values()], dtype=np.uint32)
        self._sizes = np.ones(len(special), dtype=np.int64)
        self._starts = np.arange(len(special))

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the given distinct words, encoding the new ones."""
        number = self._number
        new = [w for w in words if w not in number]
        if new:
            ids, sizes = self._vocab.encode_words(new)
            number.update(zip(new, range(len(self._sizes), len(self._sizes) + len(new)), strict=True))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        return np.fromiter(map(number.__getitem__, words), np.int64, len(words))

    def _cut(self, text: str) -> list[bytes]:
        """Words of one text by the full pattern, with special strings as words of their own."""
        parts = self._special.split(text) if self._special else [text]
        return [w.encode() for p in parts if p for w in ([p] if p in self._vocab.special else self._pattern.findall(p))]

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words of the texts in order, and how many words each text has."""
        if len(self._number) > REMEMBERED:
            self._forget()
        texts = texts.cast(pa.large_string()).fill_null("")
        full = pa.array(np.zeros(len(texts), dtype=bool))
        for special in self._vocab.special:
            full = pc.or_(full, pc.match_substring(texts, special))
        distinct, codes, sizes = cut_words(pc.if_else(full, "", texts))
        numbers = self._learn(distinct)[codes]
        full_at = np.flatnonzero(full.to_numpy(zero_copy_only=False))
        if not len(full_at):
            return numbers, sizes
        lists = [self._cut(t) for t in texts.take(pa.array(full_at)).to_pylist()]
        distinct = [*dict.fromkeys(w for words in lists for w in words)]
        place = dict(zip(distinct, self._learn(distinct).tolist(), strict=True))
        more = np.array([place[w] for words in lists for w in words], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        sizes[full_at] = [len(words) for words in lists]
        starts[full_at] = len(numbers) + np.cumsum(sizes[full_at]) - sizes[full_at]
        return take_ranges(np.concatenate([numbers, more]), starts, sizes), sizes

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has, without writing them out."""
        numbers, words = self.words(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self._sizes[numbers])])[np.concatenate([[0], np.cumsum(words)])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each text has."""
        numbers, words = self.words(texts)
        sizes = self._sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(words)])]
        return take_ranges(self._ids, self._starts[numbers], sizes), np.diff(ends)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker process's encoder; what it has learned stays known from task to task."""
    return Encoder(vocabulary(definition))


def slices(batch: pa.RecordBatch, column: str = "text") -> list[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `SLICE_BYTES` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def definition(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Text of a vocabulary file for all executors; its size does not depend on the data."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
