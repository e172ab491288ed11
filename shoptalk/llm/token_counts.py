"""Token counts that follow edits.

A document's text is cut into leaves of some hundred characters, and a segment
tree adds up the tokens of the leaves.  Leaves end only before a space between
two other characters.  The encoding always splits there, whatever stands around,
so the leaves' counts add up to the count of the whole text.

After an edit, leaves that still match the text from the front and from the back
keep their counts.  Where the edit touches the border of such a leaf, the leaf
joins the edited region.  Only that region is encoded again, and only the sums
above it change.  Where an edit makes a region outgrow its leaves, the tree gets
more leaves; the other leaves keep their counts even then.

Null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptalk.llm.tokenizer import default_ranks, encoding

LEAF = 256
TREE = "struct<chars:array<int>,hashes:array<bigint>,sums:array<bigint>,encoded:bigint>"


def _splits(text: str, at: int) -> bool:
    """Whether the encoding splits the text at ``at`` for certain."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def _next_split(text: str, at: int) -> int:
    while (at := text.find(" ", at)) >= 0:
        if _splits(text, at):
            return at
        at += 1
    return len(text)


def _hash(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def _leaves(text: str, size: int) -> list[str]:
    out, at = [], 0
    while at < len(text):
        end = _next_split(text, at + size)
        out.append(text[at:end])
        at = end
    return out


class TokenTree:
    """Leaves of a text, and in ``sums`` the tokens below each node: the root is 1, the children of i are 2i and 2i+1."""

    def __init__(self, chars: list[int], hashes: list[int], sums: np.ndarray, encoded: int = 0):
        self.chars, self.hashes, self.sums, self.encoded = chars, hashes, sums, encoded

    @property
    def total(self) -> int:
        return int(self.sums[1])

    @classmethod
    def over(cls, chars: list[int], hashes: list[int], counts: list[int], encoded: int) -> TokenTree:
        width = 1 << max(len(chars) - 1, 0).bit_length()
        sums = np.zeros(2 * width, np.int64)
        sums[width : width + len(counts)] = counts
        while width > 1:
            width //= 2
            sums[width : 2 * width] = sums[2 * width : 4 * width : 2] + sums[2 * width + 1 : 4 * width : 2]
        return cls(chars, hashes, sums, encoded)

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        leaves = _leaves(text, LEAF)
        return cls.over([len(x) for x in leaves], [_hash(x) for x in leaves], [count(x) for x in leaves], len(text))

    def edited(self, text: str, count: Callable[[str], int]) -> TokenTree:
        """The tree of ``text``; ``encoded`` says how many characters were encoded for it."""
        n, first, begin = len(self.chars), 0, 0
        while first < n and self._same(first, text[begin : begin + self.chars[first]]):
            begin += self.chars[first]
            first += 1
        last, end = n, len(text)
        while last > first and end - self.chars[last - 1] >= begin and self._same(last - 1, text[end - self.chars[last - 1] : end]):
            last -= 1
            end -= self.chars[last]
        if first == last and begin == end:
            return TokenTree(self.chars, self.hashes, self.sums)
        while first and not _splits(text, begin):
            first -= 1
            begin -= self.chars[first]
        while last < n and not _splits(text, end):
            end += self.chars[last]
            last += 1
        if first == last and first:
            first -= 1
            begin -= self.chars[first]
        region, room = text[begin:end], last - first
        outgrown = len(region) > 4 * LEAF * room
        fresh = _leaves(region, LEAF if outgrown else max(LEAF, -(-len(region) // room)))
        chars, hashes, counts = [len(x) for x in fresh], [_hash(x) for x in fresh], [count(x) for x in fresh]
        if len(fresh) > room:
            width = len(self.sums) // 2
            old = self.sums[width : width + n].tolist()
            return TokenTree.over(
                self.chars[:first] + chars + self.chars[last:],
                self.hashes[:first] + hashes + self.hashes[last:],
                old[:first] + counts + old[last:],
                len(region),
            )
        spare = room - len(fresh)
        tree = TokenTree(
            self.chars[:first] + chars + [0] * spare + self.chars[last:],
            self.hashes[:first] + hashes + [_hash("")] * spare + self.hashes[last:],
            self.sums.copy(),
            len(region),
        )
        for leaf, tokens in enumerate(counts + [0] * spare, first):
            tree._set(leaf, tokens)
        return tree

    def _same(self, leaf: int, text: str) -> bool:
        return len(text) == self.chars[leaf] and _hash(text) == self.hashes[leaf]

    def _set(self, leaf: int, tokens: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while change and node:
            self.sums[node] += change
            node //= 2


def _frame(trees: list[TokenTree]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "chars": [t.chars for t in trees],
            "hashes": [t.hashes for t in trees],
            "sums": [t.sums for t in trees],
            "encoded": [t.encoded for t in trees],
        }
    )


def _counter(ranks: str) -> Callable[[str], int]:
    encode = encoding(ranks).encode_ordinary
    return lambda text: len(encode(text))


def token_tree(text: Column, ranks: str | None = None) -> Column:
    """The segment tree of every text; keep it with the document."""
    ranks = ranks or default_ranks()

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        count = _counter(ranks)
        return _frame([TokenTree.build(t or "", count) for t in texts])

    return build(text)


def edited_tree(tree: Column, text: Column, ranks: str | None = None) -> Column:
    """The tree of the edited ``text``, made from the ``tree`` before the edit."""
    ranks = ranks or default_ranks()

    @F.pandas_udf(TREE)
    def update(trees: pd.DataFrame, texts: pd.Series) -> pd.DataFrame:
        count = _counter(ranks)
        old = (
            TokenTree(list(c), list(h), np.asarray(s))
            for c, h, s in zip(trees["chars"], trees["hashes"], trees["sums"], strict=True)
        )
        return _frame([o.edited(t or "", count) for o, t in zip(old, texts, strict=True)])

    return update(tree, text)


def n_tokens(tree: Column) -> Column:
    return tree["sums"][1]
