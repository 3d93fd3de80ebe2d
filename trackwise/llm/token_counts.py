"""Token counts that follow edits without encoding whole texts again.

No token reaches across white space, so a text's count is the sum over its
segments between white space. A segment tree keeps sums over runs of the text
and can be stored beside it. An edit is widened to the white space around it;
the old and the new version of that region are encoded, and the difference is
added on the way up the tree.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, functions as F

from trackwise.llm import bpe

#: Characters per leaf, at least; a leaf ends at white space.
LEAF_CHARS = 1024
TREE = pa.struct([("ends", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))])
TREE_DDL = "struct<ends:array<int>,sums:array<bigint>>"
Edit = tuple[int, int, str]
Count = Callable[[list[str]], list[int]]


def is_space(char: str) -> bool:
    return bool(bpe.SPACES.match(char))


def counter(encoder: bpe.WordEncoder) -> Count:
    return lambda texts: [len(ids) // 4 for ids in encoder.encode(texts)]


def regions(text: str, edits: Iterable[Edit]) -> list[Edit]:
    """Edits widened to the white space around them; those that touch are one.

    Edits are taken in order of position, those at one position as given; an
    edit that begins within an earlier one begins at its end.
    """
    out: list[Edit] = []
    start, done, parts = 0, 0, None  # the open region and the end of its last edit

    def close() -> None:
        end = done
        while end < len(text) and not is_space(text[end]):
            end += 1
        out.append((start, end, "".join(parts) + text[done:end]))

    for first, last, instead in sorted(edits, key=lambda edit: edit[0]):
        first = max(min(first, len(text)), done)
        last = max(min(last, len(text)), first)
        if parts is not None and not bpe.SPACES.search(text, done, first):
            parts += [text[done:first], instead or ""]
        else:
            if parts is not None:
                close()
            start = first
            while start > done and not is_space(text[start - 1]):
                start -= 1
            parts = [text[start:first], instead or ""]
        done = last
    if parts is not None:
        close()
    return out


class CountTree:
    """Sums of token counts over a text. Leaf ``k`` is the text up to
    ``ends[k]``; node ``n`` of ``sums`` has children ``2n`` and ``2n + 1``, and
    node 1 is the whole text."""

    def __init__(self, ends: list[int], sums: list[int]):
        self.ends, self.sums = ends, sums

    @classmethod
    def of(cls, text: str, count: Count) -> CountTree:
        ends, start = [], 0
        while start < len(text):
            gap = bpe.SPACES.search(text, min(start + LEAF_CHARS, len(text)))
            start = gap.end() if gap else len(text)
            ends.append(start)
        ends = ends or [0]
        width = 1 << (len(ends) - 1).bit_length()
        sums = [0] * width + count([text[a:b] for a, b in zip([0, *ends], ends, strict=False)])
        sums += [0] * (2 * width - len(sums))
        for k in range(width - 1, 0, -1):
            sums[k] = sums[2 * k] + sums[2 * k + 1]
        return cls(ends, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def add(self, leaf: int, change: int) -> None:
        node = len(self.sums) // 2 + leaf
        while change and node:
            self.sums[node] += change
            node //= 2

    def apply(self, text: str, edits: Iterable[Edit], count: Count) -> tuple[str, int]:
        """Replace ranges of ``text``, which the tree is of, by other texts and
        make it the tree of the result. Returns that and how many characters
        were encoded for it."""
        changed = regions(text, edits)
        old: list[tuple[int, str]] = []  # leaf and text of every part that goes
        for start, end, _ in changed:
            while start < end:
                leaf = bisect_right(self.ends, start)
                stop = min(end, self.ends[leaf])
                old.append((leaf, text[start:stop]))
                start = stop
        counts = count([part for _, part in old] + [new for *_, new in changed])
        for (leaf, _), n in zip(old, counts, strict=False):
            self.add(leaf, -n)
        parts, ends, done, length, k = [], [], 0, 0, 0
        for (start, end, new), n in zip(changed, counts[len(old):], strict=True):
            first = bisect_right(self.ends, start) if start < len(text) else bisect_left(self.ends, start)
            self.add(first, n)
            while k < first:
                ends.append(length + self.ends[k] - done)
                k += 1
            parts += [text[done:start], new]
            length += start - done + len(new)
            done = end
            while k < len(self.ends) and self.ends[k] <= end:
                ends.append(length)
                k += 1
        self.ends = ends + [length + e - done for e in self.ends[k:]]
        return "".join([*parts, text[done:]]), sum(len(new) for *_, new in changed)


def count_tree(text: Column | str, tokenizer: Broadcast) -> Column:
    """The tree of a text's token counts, to be stored beside it. A null text
    counts as empty."""
    @F.arrow_udf(TREE_DDL)
    def trees(texts: pa.Array) -> pa.Array:
        count = counter(bpe.encoder(tokenizer.value))
        return pa.array([vars(CountTree.of(text.as_py() or "", count)) for text in texts], TREE)
    return trees(text)


def edited(text: Column | str, tree: Column | str, edits: Column | str, tokenizer: Broadcast) -> Column:
    """``text, tree, encoded_again`` after ``edits``, an array of ``start,
    stop, text``: the characters from ``start`` up to ``stop`` are replaced by
    ``text``. ``tree`` is the stored tree of ``text``; only the edited regions
    are encoded. Null edits change nothing."""
    @F.arrow_udf(f"struct<text:string,tree:{TREE_DDL},encoded_again:bigint>")
    def results(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count, out = counter(bpe.encoder(tokenizer.value)), []
        for text, stored, own in zip(texts, trees, edits, strict=True):
            tree = CountTree(**stored.as_py())
            new, again = tree.apply(text.as_py() or "", [tuple(e.values()) for e in own.as_py() or ()], count)
            out.append({"text": new, "tree": vars(tree), "encoded_again": again})
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", TREE), ("encoded_again", pa.int64())]))
    return results(text, tree, edits)


def recount(text: Column | str, edit: Callable[[str], Iterable[Edit]], tokenizer: Broadcast) -> Column:
    """Token counts ``before`` and ``after`` the edits that ``edit`` makes to a
    text, and the characters that were ``encoded_again``, in one pass over texts
    without a stored tree. A null text counts as empty."""
    @F.arrow_udf("struct<before:bigint,after:bigint,encoded_again:bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        encoder, out = bpe.encoder(tokenizer.value), []
        count = counter(encoder)
        with bpe.uncollected():
            for block in bpe.blocks(text.as_py() for text in texts):
                encoder.prepare([bpe.split_spaces(text or "") for text in block])
                for text in block:
                    tree = CountTree.of(text or "", count)
                    before = tree.total
                    _, again = tree.apply(text or "", edit(text or ""), count)
                    out.append({"before": before, "after": tree.total, "encoded_again": again})
        return pa.array(out, pa.struct([("before", pa.int64()), ("after", pa.int64()), ("encoded_again", pa.int64())]))
    return counts(text)


def repeated_lines(text: str) -> list[Edit]:
    """Edits that delete every line equal to an earlier one, with the line
    feed before it."""
    seen, at, edits = set(), 0, []
    for line in text.split("\n"):
        if line in seen:
            edits.append((at - 1, at + len(line), ""))
        seen.add(line)
        at += len(line) + 1
    return edits
