"""Delete passages that occur in earlier documents, with prefix-partitioned suffix trees.

A document is a sequence of words.  A *window* is ``SPAN`` consecutive words.  A
word goes if a window over it also occurs in a document with a smaller id.

Suffixes are sampled: in every window, the suffix that begins with the ``LEAD``
words of smallest hash stands for the window, so equal windows choose equal
suffixes.  Windows in a row that choose the same suffix travel as one *piece* of text.

1. Prefixes of ``LEAD`` words split the suffixes into groups that fit in memory.
   A suffix whose prefix no other document has is a leaf right below the root; it
   repeats nothing and is dropped.
2. The others are sent again with their words.  Under a prefix that alone would
   fill a group, the whole window is the prefix, which spreads its suffixes over many.
3. Each group sorts its suffixes into a tree.  Those that agree in ``SPAN`` words lie
   below one inner node of at least that depth: they repeat each other, and only those
   of the smallest document stay.  Overlapping repeats add up to maximal ones.

Pieces with equal text are settled among the documents that a task reads together,
and only the first is sent, so a passage that very many documents share stays small.

Null and empty texts have no words.  Rows that share an id are one document to
each other: a passage that only they share stays.  Rows without an id come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.llm.common import read

SPAN = 13
LEAD = 5
#: Characters of text that a task takes up at a time.
SLICE = 4_000_000
#: Sampled suffixes for which one group is planned.
GROUP = 250_000
#: A prefix is looked at as a common one if a slice has it so many times.
OFTEN = 3

_FOUND = "_doc long, _tag int, places binary"
_SENT = "slot long, doc binary, tag binary, at binary, prefix binary, text binary"


def _numbers(name: str, n: int) -> np.ndarray:
    """Odd pseudo-random numbers, the same in every process."""
    return np.array([xxhash.xxh64_intdigest(f"{name}{i}") | 1 for i in range(n)], dtype=np.uint64)


_BYTES, _PLACES = _numbers("byte", 256), _numbers("place", LEAD)
_BYTES[list(b" \t\n\r\x0b\x0c")] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some documents: runs of characters other than ASCII white space.

    ``start`` and ``end`` are their places in ``text``, ``doc`` their rows, ``base`` each row's first word.
    """

    def __init__(self, texts: pd.Series):
        raw = [(t or "").encode() for t in texts]
        self.text = b"\n".join([*raw, b""])
        inside = np.concatenate([[False], _BYTES[np.frombuffer(self.text, np.uint8)] != 0])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        rows = np.cumsum([0, *(len(r) + 1 for r in raw)])
        self.base = np.searchsorted(self.start, rows)
        self.doc = np.repeat(np.arange(len(raw)), np.diff(self.base))
        self.base = self.base[:-1]

    def hashes(self, at_once: int = 200_000) -> np.ndarray:
        """A hash of each word: its bytes' numbers times powers of one base, added up."""
        out = []
        for i in range(0, len(self.start), at_once):
            start, end = self.start[i : i + at_once], self.end[i : i + at_once]
            values = _BYTES[np.frombuffer(self.text[start[0] : end[-1]], np.uint8)]
            start = start - start[0]
            within = np.arange(len(values)) - np.repeat(start, np.diff(np.append(start, len(values))))
            powers = np.cumprod(np.full(within.max() + 1, _BASE, np.uint64))
            out.append(np.add.reduceat(values * powers[within], start))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)

    def joined(self, first: int, count: int) -> bytes:
        """``count`` words from ``first`` on, separated by single spaces."""
        return b" ".join(self.text[self.start[first] : self.end[first + count - 1]].split())


def sampled(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that windows choose: their first words, hashes of their prefixes, and
    the first and the number of the windows that choose each."""
    hashes, wide = words.hashes(), SPAN - LEAD + 1
    windows = len(hashes) - SPAN + 1
    if windows < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    runs = len(hashes) - LEAD + 1
    prefixes = sum(hashes[i : runs + i] * _PLACES[i] for i in range(LEAD))
    prefixes ^= prefixes >> np.uint64(31)
    # The last four bits of the smallest hash tell where in the window it is.
    bits = np.uint64(15)
    smallest = np.full(windows, np.iinfo(np.uint64).max, np.uint64)
    for i in range(wide):
        np.minimum(smallest, prefixes[i : windows + i] & ~bits | np.uint64(i), out=smallest)
    chosen = (smallest & bits).astype(np.int64) + np.arange(windows)
    whole = np.flatnonzero(words.doc[:windows] == words.doc[SPAN - 1 :])
    chosen = chosen[whole]
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[new], prefixes[chosen[new]], whole[new], np.diff(np.append(new, len(chosen)))


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            part = batch["text"].str.len().fillna(0).cumsum() // SLICE
            yield from (rows for _, rows in batch.groupby(part.to_numpy()))


# Prefixes --------------------------------------------------------------------


def _count_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many suffixes a slice has (``whole``), and the prefixes that it has often."""
    for rows in _slices(batches):
        prefix, n = np.unique(sampled(Words(rows["text"]))[1], return_counts=True)
        often = n >= OFTEN
        yield pd.DataFrame(
            {
                "whole": [True] + [False] * int(often.sum()),
                "prefix": np.concatenate([[0], prefix[often].view(np.int64)]),
                "n": np.concatenate([[n.sum()], n[often]]).astype(np.int64),
            }
        )


def _plan(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of groups, and the prefixes that would fill a group: at most as many as groups."""
    counts = docs.select("text").mapInPandas(_count_prefixes, "whole boolean, prefix long, n long")
    counts = counts.groupBy("whole", "prefix").agg(F.sum("n").alias("n")).where(F.col("whole") | (F.col("n") > GROUP))
    found = counts.collect()
    total = sum(r.n for r in found if r.whole)
    return total // GROUP + 1, np.array([r.prefix for r in found if not r.whole], np.int64).view(np.uint64)


def _pack(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes(), 1)


def _unpacked(packed: pd.Series, dtype: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(zstandard.decompress(p), dtype) for p in packed])


def _sent(slots: int, doc, tag, at, prefix, text: list[bytes] | None = None) -> pd.DataFrame:
    """One row for each group that gets some of these entries."""
    slot = (prefix % np.uint64(slots)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1):
        if len(part):
            lines = b"\n".join([text[i] for i in part]) if text else b""
            columns = (doc.astype(np.int64), tag.astype(np.int32), at.astype(np.int32), prefix)
            rows.append((int(slot[part[0]]), *(_pack(c[part]) for c in columns), _pack(lines)))
    return pd.DataFrame(rows, columns=["slot", "doc", "tag", "at", "prefix", "text"])


def _by_document(doc: np.ndarray, tag: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """The places of each document as one row."""
    order = np.lexsort((at, tag, doc))
    doc, tag, at = doc[order], tag[order], at[order].astype(np.int32)
    new = np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(tag) != 0)])[: len(doc)]
    starts = np.flatnonzero(new)
    places = [p.tobytes() for p in np.split(at, starts[1:])][: len(starts)]
    return pd.DataFrame({"_doc": doc[starts], "_tag": tag[starts], "places": places})


def _send_prefixes(slots: int, common: np.ndarray) -> Callable:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            words = Words(rows["text"])
            at, prefix, _, _ = sampled(words)
            rare = ~np.isin(prefix, common)
            at, prefix = at[rare], prefix[rare]
            row = words.doc[at]
            doc, tag = (rows[c].to_numpy()[row] for c in ("_doc", "_tag"))
            yield _sent(slots, doc, tag, at - words.base[row], prefix)

    return send


def _with_company(entries: pd.DataFrame) -> pd.DataFrame:
    """The suffixes of a group whose prefix several documents have."""
    doc, tag, at = (_unpacked(entries[c], t) for c, t in (("doc", "i8"), ("tag", "i4"), ("at", "i4")))
    prefix = _unpacked(entries["prefix"], "u8")
    order = np.lexsort((doc, prefix))
    starts = np.flatnonzero(np.concatenate([[True], np.diff(prefix[order]) != 0]))
    sizes = np.diff(np.append(starts, len(order)))
    shared = doc[order][starts] < doc[order][starts + sizes - 1]
    kept = order[np.repeat(shared, sizes)]
    return _by_document(doc[kept], tag[kept], at[kept])


# Pieces and trees ------------------------------------------------------------


def _pieces(words: Words, found: pd.Series, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, numbers of windows and prefixes of the pieces that may hold a repeat."""
    at, prefix, first, windows = sampled(words)
    shared = np.zeros(len(words.doc), bool)
    for base, places in zip(words.base, found, strict=True):
        if places is not None:
            shared[base + np.frombuffer(b"".join(places), np.int32)] = True
    hot = np.isin(prefix, common)
    cold = shared[at] & ~hot
    one = np.repeat(first[hot], windows[hot])
    one += np.arange(len(one)) - np.repeat(np.cumsum(windows[hot]) - windows[hot], windows[hot])
    whole = np.array([xxhash.xxh64_intdigest(words.joined(i, SPAN)) for i in one], np.uint64)
    return (
        np.concatenate([first[cold], one]),
        np.concatenate([windows[cold], np.ones_like(one)]),
        np.concatenate([prefix[cold], whole]),
    )


def _send_pieces(slots: int, common: np.ndarray) -> Callable:
    """Pieces for the groups; those that an earlier document of the slice has go to slots below zero."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            words = Words(rows["text"])
            first, windows, prefix = _pieces(words, rows["found"], common)
            row = words.doc[first]
            doc, tag = (rows[c].to_numpy()[row] for c in ("_doc", "_tag"))
            at = first - words.base[row]
            known: dict[bytes, int] = {}
            kept, texts, later = [], [], []
            ids = doc.tolist()
            for i in np.argsort(doc, kind="stable").tolist():
                text = words.joined(first[i], windows[i] + SPAN - 1)
                if known.setdefault(text, ids[i]) < ids[i]:
                    later.append(i)
                else:
                    kept.append(i)
                    texts.append(text)
            yield _sent(slots, doc[kept], tag[kept], at[kept], prefix[kept], texts)
            again = np.repeat(np.array(later, np.int64), windows[later])
            n = windows[later]
            place = at[again] + np.arange(len(again)) - np.repeat(np.cumsum(n) - n, n)
            settled = _sent(slots, doc[again], tag[again], place, doc[again].astype(np.uint64))
            yield settled.assign(slot=-1 - settled["slot"])

    return send


def nodes_at(words: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, the number of its node at ``depth``, in sorted order of the suffixes.

    Suffixes are ordered by one word, then two, four and so on: each round sorts pairs of
    numbers of the round before.  Suffixes below one node have the same first ``depth`` words.
    """
    node, known = words, 1
    while known < depth:
        step = min(known, depth - known)
        after = np.zeros_like(node)
        after[:-step] = node[step:] + 1
        node = np.unique(node * (after.max() + 1) + after, return_inverse=True)[1]
        known += step
    return node


def _repeats(entries: pd.DataFrame) -> pd.DataFrame:
    """The windows of a group that a smaller document has too."""
    doc, tag, at = (_unpacked(entries[c], t) for c, t in (("doc", "i8"), ("tag", "i4"), ("at", "i4")))
    if entries["slot"].iloc[0] < 0:
        return _by_document(doc, tag, at)
    numbers: dict[bytes, int] = {b"\n": 0}
    parts = []
    for packed in entries["text"]:
        text = zstandard.decompress(packed).replace(b"\n", b" \n ").split(b" ") + [b"\n"]
        for word in set(text):
            numbers.setdefault(word, len(numbers))
        parts.append(np.fromiter(map(numbers.__getitem__, text), np.int64, len(text)))
    words = np.concatenate(parts)
    ends = np.flatnonzero(words == 0)
    begins = np.concatenate([[0], ends[:-1] + 1])
    windows = ends - begins - SPAN + 1
    piece = np.repeat(np.arange(len(ends)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    node = nodes_at(words, SPAN)[begins[piece] + offset]
    smallest = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, node, doc[piece])
    repeat = doc[piece] > smallest[node]
    piece, offset = piece[repeat], offset[repeat]
    return _by_document(doc[piece], tag[piece], at[piece] + offset)


# Result ----------------------------------------------------------------------


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without the words that a repeated window covers."""
    for rows in _slices(batches):
        out = []
        for text, found in zip(rows["text"], rows["found"], strict=True):
            words = kept = (text or "").encode().split()
            if found is not None:
                at = np.frombuffer(b"".join(found), np.int32)
                cover = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + SPAN, minlength=len(words) + 1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        sizes = pd.DataFrame(out, columns=["n_words", "n_removed", "text"], index=rows.index)
        yield pd.concat([rows[["_doc", "_no_id"]], sizes], axis=1)


def _with_places(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with what was found for each document, null if nothing."""
    lists = found.groupBy("_doc", "_tag").agg(F.collect_list("places").alias("found"))
    return rows.join(lists, ["_doc", "_tag"], "left").select("_doc", "_tag", "_no_id", "text", "found")


def dedup_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for each row; ``text`` holds the kept words, space-joined."""
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_doc"),
        F.hash("text").alias("_tag"),
        F.col("doc_id").isNull().alias("_no_id"),
        "text",
    )
    slots, common = _plan(rows)
    sent = rows.select("_doc", "_tag", "text").mapInPandas(_send_prefixes(slots, common), _SENT)
    shared = sent.groupBy("slot").applyInPandas(_with_company, _FOUND)
    # Both joins need the texts dealt out by document; they read one shuffle.
    dealt = rows.repartition("_doc", "_tag")
    pieces = _with_places(dealt, shared).mapInPandas(_send_pieces(slots, common), _SENT)
    repeats = pieces.groupBy("slot").applyInPandas(_repeats, _FOUND)
    cut = _with_places(dealt, repeats).mapInPandas(
        _cut, "_doc long, _no_id boolean, n_words long, n_removed long, text string"
    )
    return cut.select(F.when(~F.col("_no_id"), F.col("_doc")).alias("doc_id"), "n_words", "n_removed", "text")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document has and loses, and a digest of those it keeps."""
    kept = dedup_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
