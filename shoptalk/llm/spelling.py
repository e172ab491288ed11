"""Group spelling variants: words that differ by one letter, led by the most frequent.

Two words are near if one becomes the other by inserting, deleting or replacing
one code point.  Near words are found with a bidirectional FM-index: one index
of the vocabulary and one of the vocabulary reversed, each word between
delimiters.  The search scheme splits a word in two.  An error lies in one of
the halves, so the other is matched exactly, and the search goes on across the
first allowing one error, narrowing intervals of suffix ranks symbol by symbol.

An index holds a block of the vocabulary.  Near words share their first or last
``SHARED`` letters, so words are dealt to blocks by these, and a block that gets too
many words is cut into smaller ones that are searched for all of its words.

Words shorter than ``2 * SHARED`` code points, null words and rare words are left
out.  An empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.llm.common import stored
from shoptalk.operators.graph import tree_roots

SHARED = 3
#: Words in one index.
BLOCK = 50_000
#: Words searched at a time.
_QUERIES = 5_000
_DELIMITER = 1


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling; the last code is unique and smallest."""
    rank, step = codes.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (after.max() + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == len(codes) - 1:
            return order
        step *= 2


class SuffixRanks:
    """FM-index of distinct words: any string's occurrences are an interval of suffix ranks."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), dtype=np.uint32)
        self.symbols, codes = np.unique(text, return_inverse=True)
        codes = np.append(codes + _DELIMITER, 0)
        order = _suffix_order(codes)
        self.size = len(codes)
        self.word = (np.cumsum(codes == _DELIMITER) - 1)[order]
        # The ranks of suffixes that follow a symbol, symbol by symbol.  A symbol's place in this list
        # is the rank of the suffix that begins with it, so one search extends an interval to the left.
        self.follow = np.sort(codes[order - 1] * (self.size + 1) + np.arange(self.size))

    def codes(self, text: str) -> np.ndarray:
        """The symbols of a text; unknown ones get a number that nothing follows."""
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.symbols, points), len(self.symbols) - 1)
        return np.where(self.symbols[at] == points, at + _DELIMITER, len(self.symbols) + _DELIMITER)

    def extend(self, symbol, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the strings with ``symbol`` put before them."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.follow, base + low), np.searchsorted(self.follow, base + high)

    def near(self, queries: list[str], errors_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) with one error among the query's first ``errors_in`` code points."""
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        text, start = self.codes("".join(queries)), np.cumsum(lengths) - lengths
        q, left = np.arange(len(queries)), lengths.copy()
        low, high = self.extend(_DELIMITER, np.zeros_like(q), np.full_like(q, self.size))
        while (ahead := left > errors_in).any():
            symbol = text[start[ahead] + left[ahead] - 1]
            low[ahead], high[ahead] = self.extend(symbol, low[ahead], high[ahead])
            left[ahead] -= 1
        clean, found = (q, left, low, high), []
        changed = tuple(np.zeros(0, np.int64) for _ in range(4))
        while len(clean[0]) or len(changed[0]):
            clean, branches = self._branch(text, start, _some(*clean))
            q, left, low, high = _some(*(np.concatenate(pair) for pair in zip(changed, branches, strict=True)))
            # At the front of the query, the front of a word must follow.
            done = left == 0
            ends = self.extend(_DELIMITER, low[done], high[done])
            hit = ends[0] < ends[1]
            found.append((q[done][hit], self.word[ends[0][hit]]))
            q, left, low, high = (x[~done] for x in (q, left, low, high))
            changed = (q, left - 1, *self.extend(text[start[q] + left - 1], low, high))
        pairs = np.unique(np.concatenate([np.stack(f, 1) for f in found]), axis=0) if found else np.zeros((0, 2), int)
        return pairs[:, 0], pairs[:, 1]

    def _branch(self, text, start, clean):
        """One step of searches without an error so far: on without one, or with each possible error."""
        q, left, low, high = clean
        symbols = np.arange(_DELIMITER + 1, len(self.symbols) + _DELIMITER)
        every = [np.repeat(x, len(symbols)) for x in clean]
        symbol = np.tile(symbols, len(q))
        bounds = self.extend(symbol, every[2], every[3])
        some = bounds[0] < bounds[1]
        eq, eleft, elow, ehigh, symbol = every[0][some], every[1][some], bounds[0][some], bounds[1][some], symbol[some]
        inside = eleft > 0
        same = inside & (symbol == text[np.minimum(start[eq] + np.maximum(eleft - 1, 0), len(text) - 1)])
        other = inside & ~same
        lacks = left > 0
        branches = (
            (eq, eleft, elow, ehigh),  # the word has one more symbol
            (eq[other], eleft[other] - 1, elow[other], ehigh[other]),  # it has another symbol
            (q[lacks], left[lacks] - 1, low[lacks], high[lacks]),  # it lacks the symbol
        )
        on = (eq[same], eleft[same] - 1, elow[same], ehigh[same])
        return on, tuple(np.concatenate(parts) for parts in zip(*branches, strict=True))


def _some(q, left, low, high):
    kept = low < high
    return q[kept], left[kept], low[kept], high[kept]


def near_in_block(words: list[str], queries: list[str], reverse: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, word) of near words with the error in the first half, or in the second if ``reverse``.

    In the second case all words are given reversed.
    """
    index = SuffixRanks(words)
    for begin in range(0, len(queries), _QUERIES):
        part = queries[begin : begin + _QUERIES]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        query, word = index.near(part, lengths - lengths // 2 if reverse else lengths // 2)
        yield query + begin, word


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within one block; ``indexed`` and ``asked`` tell a word's parts in it."""
    reverse = bool(rows["reverse"].iloc[0])
    words, queries = rows[rows["indexed"]], rows[rows["asked"]]
    if words.empty or queries.empty:
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    turned = [[w[::-1] if reverse else w for w in part["word"]] for part in (words, queries)]
    found = [
        pd.DataFrame(
            {
                "word": queries["word"].to_numpy()[q],
                "near": words["word"].to_numpy()[w],
                "near_n": words["n"].to_numpy()[w],
            }
        )
        for q, w in near_in_block(*turned, reverse)
    ]
    return pd.concat(found)


def near_words(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of near words of ``(word, n)``; words are distinct."""
    slots = vocabulary.count() // block + 1
    sides = F.array(
        F.struct(F.lit(False).alias("reverse"), F.xxhash64(F.right("word", F.lit(SHARED))).alias("key")),
        F.struct(F.lit(True).alias("reverse"), F.xxhash64(F.left("word", F.lit(SHARED))).alias("key")),
    )
    dealt = vocabulary.select("word", "n", F.inline(sides)).withColumn("slot", F.pmod("key", F.lit(slots)))
    blocks = dealt.groupBy("reverse", "slot").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("word", F.lit(1)), F.col("blocks"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda b: F.array(
            F.struct(F.col("own").alias("i"), b.alias("j"), F.lit(True).alias("indexed"), (F.col("own") == b).alias("asked")),
            F.struct(b.alias("i"), F.col("own").alias("j"), (F.col("own") == b).alias("indexed"), F.lit(True).alias("asked")),
        ),
    )
    placed = dealt.join(blocks, ["reverse", "slot"]).withColumn("own", own)
    rows = placed.select("reverse", "slot", "word", "n", F.inline(F.array_distinct(F.flatten(cells))))
    found = rows.groupBy("reverse", "slot", "i", "j").applyInPandas(_search, "word string, near string, near_n long")
    return found.distinct()


def spelling_forms(counts: DataFrame, min_count: int = 5, lead: int = 5, block: int = BLOCK) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the frequent words of ``(word, n)``.

    ``form`` is the most frequent near word (of several, the first in code-point
    order) if it occurs at least ``lead`` times as often as the word, else null.
    ``root`` is the last word on the way from form to form.
    """
    able = (F.length("word") >= 2 * SHARED) & (F.col("n") >= min_count)
    vocabulary = stored(counts.where(able).select("word", "n"), "vocabulary")
    best = near_words(vocabulary, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    leads = -F.col("best.less") >= lead * F.col("n")
    forms = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("best.near")).alias("form"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = tree_roots(forms.select(F.col("word").alias("node"), F.col("form").alias("parent")))
    return forms.join(roots.select(F.col("node").alias("word"), "root"), "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
