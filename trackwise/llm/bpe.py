"""Byte-pair encoding and decoding of text columns.

Words are encoded by speculation: greedy longest match proposes tokens, then
every adjacent pair of proposed tokens is tested at once with array lookups.
A sequence whose adjacent pairs are all compatible (neither token could have
merged across their border before it was complete) is the one that merging by
rank would give. Only words with an incompatible pair are merged exactly.

The tokenizer is a ``tokenizers`` JSON file whose model is BPE with an end of
word suffix and whose split pattern never crosses white space. The file is
read by the driver and broadcast, so executors need no copy of it.
"""

from __future__ import annotations

import gc
import heapq
import itertools
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers import Tokenizer

#: Size of the encoded words that a Python worker remembers before it forgets
#: those that it has not met again; it holds up to twice as much.
CACHE_BYTES = 96 << 20
#: What Python needs for a remembered word besides its text and tokens.
ENTRY_BYTES = 200
#: Characters of text that are split into words at once.
BLOCK_CHARS = 500_000
#: Words shorter than two to this power are merged together, step by step.
LOCKSTEP_BITS = 6
NEVER = np.iinfo(np.int64).max

#: White space as the tokenizer's ``\s`` has it. ``str.split`` also splits at
#: the four separators below, which the tokenizer takes for symbols.
SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
NOT_SPACES = "\x1c\x1d\x1e\x1f"


def split_spaces(text: str) -> list[str]:
    """The pieces of ``text`` between white space."""
    if any(c in text for c in NOT_SPACES):
        return [w for w in SPACES.split(text) if w]
    return text.split()


class PairTable:
    """Merge ranks and the test whether two tokens can stand side by side."""

    def __init__(self, n_tokens: int, left: np.ndarray, right: np.ndarray, made: np.ndarray):
        self.n = n_tokens
        self.rank = np.full(n_tokens, -1, np.int64)
        self.rank[made] = np.arange(len(made))
        self.made = made
        self.first = np.full(n_tokens, -1, np.int64)
        self.last = np.full(n_tokens, -1, np.int64)
        self.first[made], self.last[made] = left, right
        keys = left * n_tokens + right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank at which tokens a and b merge, ``NEVER`` if they don't."""
        key = a * self.n + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether each pair of tokens stays apart when its text is merged by
        rank; with ``until``, whether it does so before that rank.

        Goes back through the merges that made both tokens, latest first. At
        each step the two pieces at the border must not merge before either
        is taken up by its own neighbour; of equal merges the left one is
        first.
        """
        a, b = a.copy(), b.copy()
        end_a = np.full(len(a), NEVER) if until is None else until.copy()
        end_b = end_a.copy()
        if until is not None:
            end_b -= 1
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            r = self.merge_rank(x, y)
            crossed = (r != NEVER) & (r < end_a[live]) & (r <= end_b[live])
            good[live[crossed]] = False
            rx, ry = self.rank[x], self.rank[y]
            going = ~crossed & ((rx >= 0) | (ry >= 0))
            back_a, back_b = live[going & (rx > ry)], live[going & (rx <= ry)]
            end_a[back_a] = self.rank[a[back_a]]
            a[back_a] = self.last[a[back_a]]
            end_b[back_b] = self.rank[b[back_b]]
            b[back_b] = self.first[b[back_b]]
            live = live[going]
        return good


class WordEncoder:
    """Encodes text with one tokenizer file; lives in a Python worker."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("the tokenizer must be BPE with an end of word suffix")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalize = tokenizer.normalizer.normalize_str
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        vocab: dict[str, int] = model["vocab"]
        self.vocab, self.suffix = vocab, model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(
            *((vocab[x], vocab[y], vocab[x + y]) for x, y in merges), strict=True))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        n = max(*vocab.values(), *special.values()) + 1
        self.pairs = PairTable(n, left, right, made)
        self.merged = {(x, y): (r, z) for r, (x, y, z) in enumerate(
            zip(left.tolist(), right.tolist(), made.tolist(), strict=True))}
        # tokens that merging their own text does not give are never proposed
        apart = self.pairs.compatible(left, right, until=np.arange(len(made)))
        unreachable = {int(t) for t in made[~apart]}
        cut = len(self.suffix)
        self.ends = {t[:-cut]: i for t, i in vocab.items() if t.endswith(self.suffix) and i not in unreachable}
        self.starts = {t: i for t, i in vocab.items() if not t.endswith(self.suffix) and i not in unreachable}
        self.reach: dict[str, int] = {}  # longest token by its first three characters
        for t in self.starts:
            self.reach[t[:3]] = max(len(t), self.reach.get(t[:3], 2))
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; empty if a character is in no token."""
        ids, i, n = [], 0, len(word)
        while i < n:
            if (end := self.ends.get(word[i:])) is not None:
                ids.append(end)
                break
            for j in range(min(n - 1, i + self.reach.get(word[i:i + 3], 2)), i, -1):
                if (t := self.starts.get(word[i:j])) is not None:
                    ids.append(t)
                    i = j
                    break
            else:
                return []
        return ids

    def merge(self, word: str) -> list[int]:
        """Exact merging of one long word by rank, the leftmost of equal
        ranks first."""
        ids = self.symbols(word)
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(self.merged[p], i, p) for i, p in enumerate(itertools.pairwise(ids)) if p in self.merged]
        heapq.heapify(heap)
        while heap:
            (_, made), i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] >= 0 and (p := (ids[x], ids[after[x]])) in self.merged:
                    heapq.heappush(heap, (self.merged[p], x, p))
        return [t for t in ids if t >= 0]

    def symbols(self, word: str) -> list[int]:
        """The single-character tokens of a word; unknown ones are left out."""
        return [self.vocab[c] for c in [*word[:-1], word[-1] + self.suffix] if c in self.vocab]

    def merge_many(self, words: list[str]) -> list[list[int]]:
        """Exact merging of many words of similar length: each step applies
        every word's lowest-ranked merge."""
        rows = [self.symbols(w) for w in words]
        ids = np.full((len(rows), max(map(len, rows), default=0) + 2), -1, np.int64)
        for k, row in enumerate(rows):
            ids[k, :len(row)] = row
        ranks = self.pairs.merge_rank(ids[:, :-1], ids[:, 1:])
        live, columns = np.arange(len(rows)), np.arange(ids.shape[1])
        out = ids.copy()
        while len(live):
            at = ranks.argmin(axis=1)
            row = np.arange(len(live))
            rank = ranks[row, at]
            done = rank == NEVER
            if done.any():
                out[live[done]] = ids[done]
                live, ids, ranks, at, rank = (x[~done] for x in (live, ids, ranks, at, rank))
                row = row[:len(live)]
            ids[row, at] = self.pairs.made[rank]
            ids[:, :-1] = np.where(columns[:-1] <= at[:, None], ids[:, :-1], ids[:, 1:])
            ranks[:, :-1] = np.where(columns[:-2] <= at[:, None], ranks[:, :-1], ranks[:, 1:])
            ranks[row, at] = self.pairs.merge_rank(ids[row, at], ids[row, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[row, left] = self.pairs.merge_rank(ids[row, left], ids[row, left + 1])
        sizes = (out >= 0).sum(axis=1).tolist()
        return [x[:n] for x, n in zip(out.tolist(), sizes, strict=True)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of pre-tokens in the tokenizer's byte alphabet."""
        encoded = [self.propose(w) for w in words]
        sizes = np.array([len(p) for p in encoded])
        flat = np.fromiter(itertools.chain.from_iterable(encoded), np.int64)
        failed = sizes == 0
        if len(flat) > 1:
            owner = np.repeat(np.arange(len(words)), sizes)
            inside = owner[1:] == owner[:-1]
            pairs, at = np.unique(flat[:-1][inside] * self.pairs.n + flat[1:][inside], return_inverse=True)
            good = self.pairs.compatible(pairs // self.pairs.n, pairs % self.pairs.n)
            failed[owner[1:][inside][~good[at]]] = True
        lengths = defaultdict(list)
        for k in np.flatnonzero(failed).tolist():
            lengths[len(words[k]).bit_length()].append(k)
        for bits, group in lengths.items():
            own = [words[k] for k in group]
            exact = map(self.merge, own) if bits > LOCKSTEP_BITS else self.merge_many(own)
            for k, ids in zip(group, exact, strict=True):
                encoded[k] = ids
        return encoded

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of raw text without white space and remember them."""
        special = {}
        if self.special_pattern:
            special = {p: self.special_pattern.split(p) for p in pieces if self.special_pattern.search(p)}
        runs = [p for p in pieces if p not in special] + [r for split in special.values() for r in split[::2] if r]
        normal = self.normalize(" ".join(runs))
        found = self.pre_tokenize(normal)
        ends = np.cumsum([len(x) + 1 for x in normal.split(" ")])
        of_run = np.searchsorted(ends, np.fromiter((start for _, (start, _) in found), np.int64, len(found)), "right")
        words = list(dict.fromkeys(word for word, _ in found))
        ids = {w: array("i", x).tobytes() for w, x in zip(words, self.encode_words(words), strict=True)}
        tokens = (ids[word] for word, _ in found)
        encoded = {r: b"".join(itertools.islice(tokens, n)) for r, n in zip(
            runs, np.bincount(of_run, minlength=len(runs)).tolist(), strict=True)}
        for piece, split in special.items():
            encoded[piece] = b"".join(
                np.int32(self.special[r]).tobytes() if k % 2 else encoded.get(r, b"") for k, r in enumerate(split))
        self.remember(encoded)

    def remember(self, encoded: dict[str, bytes]) -> None:
        self.known.update(encoded)
        self.held += sum(map(len, encoded)) + sum(map(len, encoded.values())) + ENTRY_BYTES * len(encoded)

    def prepare(self, split: list[list[str]]) -> None:
        """Learn all new pieces of several split texts at once, which costs
        far less than text by text."""
        if self.held > CACHE_BYTES:
            self.older, self.known, self.held = self.known, {}, 0
        new = set().union(*split).difference(self.known)
        met = {piece: self.older[piece] for piece in new if piece in self.older}
        self.remember(met)
        new.difference_update(met)
        if new:
            self.learn(list(new))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        out: list[bytes] = []
        for block in blocks(texts):
            split = [split_spaces(text or "") for text in block]
            self.prepare(split)
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        return out


@contextmanager
def uncollected() -> Iterator[None]:
    """Pauses the search for reference cycles, of which the many short-lived
    lists of an encoder have none."""
    active = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if active:
            gc.enable()


def blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Texts in runs of about :data:`BLOCK_CHARS` characters."""
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file's content."""
    return WordEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def token_texts(tokenizer_json: str) -> pa.Array:
    """The text of every token id."""
    spec = json.loads(tokenizer_json)
    names = dict(spec["model"]["vocab"]) | {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts: list[str | None] = [None] * (max(names.values()) + 1)
    for text, i in names.items():
        texts[i] = text
    return pa.array(texts, pa.large_string())


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file (a few MB, whatever the corpus size)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column | str, tokenizer: Broadcast) -> Column:
    """Token ids (``array<int>``) of a text column, special tokens of the
    vocabulary included where the text spells them out. A null or empty text
    gives an empty array."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        with uncollected():
            encoded = encoder(tokenizer.value).encode(text.as_py() for text in texts)
        offsets = np.zeros(len(encoded) + 1, np.int64)
        np.cumsum([len(x) // 4 for x in encoded], out=offsets[1:])
        ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), ids)
    return token_ids(text)


def decode(ids: Column | str, tokenizer: Broadcast) -> Column:
    """Text of a column of token ids: the tokens' own texts joined by one
    space, as a tokenizer file without a decoder has it. Null or empty ids
    give an empty text."""
    @F.arrow_udf("string")
    def token_text(ids: pa.Array) -> pa.Array:
        texts = token_texts(tokenizer.value)
        lists = pc.fill_null(ids, pa.scalar([], ids.type))
        words = texts.take(lists.flatten())
        starts = np.zeros(len(lists) + 1, np.int32)
        np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=starts[1:])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), words), pa.scalar(" ", words.type))
        return joined.cast(pa.string())
    return token_text(ids)
