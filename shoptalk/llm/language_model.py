"""Score texts with a small causal self-attention model over subword ids.

Counting words over all training documents comes first.  Those counts give the
unigram base score, and also everything about subwords that plain counting can
know: how often each occurs, and which follows which inside words.  Subwords are
put into classes: frequent ones have a class of their own, the rest share
classes of about equal weight, and classes form groups of equal size.  A subword's
probability is that of its group given the context, times that of its class among
the group's classes given the context, times its share of the class.  So only the
groups and the classes of one group are weighed against each other at each place.

Groups and classes are predicted by one layer of causal self-attention in numpy,
on top of the counted transitions.  It is trained in rounds: every task
trains on windows of its own documents, and the tasks' parameters are averaged
by the number of windows.  The training documents are cut into consecutive
windows, and each window is trained on in one of the rounds.

Scoring cuts a document's subwords into overlapping windows.  The first
``OVERLAP`` places of a window only give context, as the window before has scored
them; every subword and the end of the text are scored once.

Null and empty texts consist of the end alone.  Documents without an id are held
out.  With no training documents at all, base scores and model scores fall back
to equal shares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.llm.common import filled_id, id_again, read, stored
from shoptalk.llm.tokenizer import default_ranks, encoding

WINDOW, OVERLAP, WIDTH = 32, 8, 16
GROUPS, MEMBERS = 32, 32
CLASSES = GROUPS * MEMBERS
#: Windows scored at once.
BATCH = 256
#: Words whose counts and subwords every task holds; the others are looked up by a join.
FREQUENT = 50_000
#: Weight of the plain class frequencies against the counted transitions.
PRIOR = 50
ROUNDS = 2
#: Distinct words or pairs that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words; on bytes, lower and split touch ASCII letters and ASCII white space only."""
    return (text or "").encode("utf-8", "replace").lower().split()


def is_held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 == 0


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(split_words(text))
                if len(found) > COUNTED_AT_ONCE:
                    yield out(found)
                    found.clear()
        yield out(found)

    def out(found: Counter) -> pd.DataFrame:
        words = pd.Series([w.decode() for w in found], dtype=object)
        return pd.DataFrame({"word": words, "n": np.fromiter(found.values(), np.int64, len(found))})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """Counted log probabilities and trained weights.

    ``to_group[b, g]`` is for group ``g`` after class ``b``, ``to_member[g, b, m]``
    for the group's class ``m`` among its own, and ``share`` for a subword in its class.
    """

    ranks: str
    class_of: np.ndarray
    share: np.ndarray
    to_group: np.ndarray
    to_member: np.ndarray
    weights: dict[str, np.ndarray]

    @property
    def end(self) -> int:
        return len(self.class_of) - 1


def subword_statistics(counts: DataFrame, ranks: str) -> tuple[np.ndarray, DataFrame]:
    """How often each subword occurs, and ``(before, after, n)`` for subwords that follow each other in a word.

    ``before`` is null for the first subword of a word.  Both sum over all words.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoding(ranks).encode_ordinary
        pairs: Counter = Counter()
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"], strict=True):
                ids = encode(" " + word)
                for pair in zip([-1, *ids[:-1]], ids, strict=True):
                    pairs[pair] += n
            if len(pairs) > COUNTED_AT_ONCE:
                yield _pairs(pairs)
                pairs.clear()
        yield _pairs(pairs)

    pairs = counts.mapInPandas(split, "before int, after int, n long")
    pairs = stored(pairs.groupBy("before", "after").agg(F.sum("n").alias("n")), "subword-pairs")
    totals = np.zeros(encoding(ranks).n_vocab + 1)
    for row in pairs.groupBy("after").agg(F.sum("n").alias("n")).collect():
        totals[row["after"]] = row["n"]
    return totals, pairs


def _pairs(pairs: Counter) -> pd.DataFrame:
    keys = np.array(list(pairs), np.int32).reshape(-1, 2)
    return pd.DataFrame({"before": keys[:, 0], "after": keys[:, 1], "n": np.fromiter(pairs.values(), np.int64, len(pairs))})


def _classes(totals: np.ndarray) -> np.ndarray:
    """Three quarters of the classes hold one frequent subword each, the last one the end of texts."""
    order = np.argsort(-totals[:-1], kind="stable")
    own = CLASSES * 3 // 4
    out = np.zeros(len(totals), np.int32)
    out[order[:own]] = np.arange(own)
    rest = np.cumsum(totals[order[own:]] + 0.1)
    shared = CLASSES - 1 - own
    out[order[own:]] = own + np.minimum(rest / rest[-1] * shared, shared - 1).astype(np.int32)
    out[-1] = CLASSES - 1
    return out


def untrained_model(counts: DataFrame, documents: int, ranks: str) -> Model:
    """The model as far as counting goes: classes, shares and transitions."""
    totals, pairs = subword_statistics(counts, ranks)
    totals[-1] = documents
    class_of = _classes(totals)
    smoothed = totals + 0.1
    share = np.log(smoothed / np.bincount(class_of, smoothed, CLASSES)[class_of])
    to_class = np.append(class_of, -1)  # place -1: no subword before

    def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"b": to_class[batch["before"]], "a": to_class[batch["after"]], "n": batch["n"]})

    counted = pairs.mapInPandas(classes, "b int, a int, n long").groupBy("b", "a").agg(F.sum("n").alias("n")).toArrow()
    before, after, n = (counted[c].to_numpy() for c in ("b", "a", "n"))
    inside, first = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)
    goes_on = before >= 0
    inside[before[goes_on], after[goes_on]] = n[goes_on]
    first[after[~goes_on]] = n[~goes_on]
    first[-1] += documents
    # What does not go on inside a word goes on with a new word or ends the text.
    mass = np.bincount(class_of, totals, CLASSES)
    ends = np.maximum(mass - inside.sum(1), 0)
    follows = inside + np.outer(ends, first / max(first.sum(), 1)) + PRIOR * (mass + 1) / (mass + 1).sum()
    follows[-1] = first + PRIOR / CLASSES
    follows = follows.reshape(CLASSES, GROUPS, MEMBERS)
    groups = follows.sum(2)
    rng = np.random.default_rng(11)
    shapes = {
        "emb": (CLASSES, WIDTH),
        "pos": (WINDOW, WIDTH),
        "q": (WIDTH, WIDTH),
        "k": (WIDTH, WIDTH),
        "v": (WIDTH, WIDTH),
        "group": (WIDTH, GROUPS),
        "member": (GROUPS, WIDTH, MEMBERS),
    }
    small = ("pos", "group", "member")
    return Model(
        ranks,
        class_of,
        share.astype(np.float32),
        np.log(groups / groups.sum(1, keepdims=True)).astype(np.float32),
        np.ascontiguousarray(np.log(follows / groups[..., None]).transpose(1, 0, 2), np.float32),
        {n: rng.normal(0, 0.02 if n in small else WIDTH**-0.5, s).astype(np.float32) for n, s in shapes.items()},
    )


_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def _sums(m: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which numpy does faster as a product."""
    return m @ np.ones(m.shape[-1], np.float32)


def _attend(w: dict[str, np.ndarray], classes: np.ndarray) -> dict[str, np.ndarray]:
    """Masked self-attention over a batch of windows; ``h`` is its output."""
    x = w["emb"][classes]
    x += w["pos"]
    q, k, v = x @ (w["q"] * np.float32(WIDTH**-0.5)), x @ w["k"], x @ w["v"]
    a = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(a, 60, out=a), out=a)
    a *= _PAST
    total = _sums(a)[..., None]
    return {"x": x, "q": q, "k": k, "v": v, "a": a, "total": total, "h": x + a @ v / total}


@dataclass
class _Predicted:
    """Predictions for the places ``at`` of a batch, which are ordered by target group."""

    at: np.ndarray
    h: np.ndarray
    group: np.ndarray
    member: np.ndarray
    spans: list[tuple[int, slice]]
    group_logits: np.ndarray
    member_logits: np.ndarray


def _predict(model: Model, h: np.ndarray, classes: np.ndarray, targets: np.ndarray, real: np.ndarray) -> _Predicted:
    at = np.flatnonzero(real)
    wanted = targets.ravel()[at]
    order = np.argsort((wanted // MEMBERS).astype(np.int16), kind="stable")
    at, wanted = at[order], wanted[order]
    group, member = wanted // MEMBERS, wanted % MEMBERS
    h, before = _flat(h)[at], classes.ravel()[at]
    edges = np.searchsorted(group, np.arange(GROUPS + 1)).tolist()
    spans = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]
    members = model.to_member[group, before]
    for g, span in spans:
        members[span] += h[span] @ model.weights["member"][g]
    return _Predicted(at, h, group, member, spans, h @ model.weights["group"] + model.to_group[before], members)


def _flat(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def _error(logits: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss by the logits."""
    d = np.exp(logits)
    d /= _sums(d)[:, None]
    d[np.arange(len(d)), target] -= 1
    return d / np.float32(max(len(d), 1))


def _gradients(model: Model, classes: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    w = model.weights
    f = _attend(w, classes)
    p = _predict(model, f["h"], classes, targets, real)
    by_group, by_member = _error(p.group_logits, p.group), _error(p.member_logits, p.member)
    own, member = by_group @ w["group"].T, np.zeros_like(w["member"])
    for g, span in p.spans:
        own[span] += by_member[span] @ w["member"][g].T
        member[g] = p.h[span].T @ by_member[span]
    dh = np.zeros_like(f["h"])
    _flat(dh)[p.at] = own
    a = f["a"] / f["total"]
    da, dv = dh @ f["v"].transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
    ds = a * (da - _sums(da * a)[..., None])
    dq, dk = ds @ f["k"] * np.float32(WIDTH**-0.5), ds.transpose(0, 2, 1) @ f["q"]
    dx = dh + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
    emb = np.zeros_like(w["emb"])
    np.add.at(emb, classes.ravel(), _flat(dx))
    x = _flat(f["x"]).T
    return {
        "emb": emb,
        "pos": dx.sum(0),
        "q": x @ _flat(dq),
        "k": x @ _flat(dk),
        "v": x @ _flat(dv),
        "group": p.h.T @ by_group,
        "member": member,
    }


def _windows(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and which targets this window scores, for one text that ``end`` starts and closes."""
    full = np.concatenate(([end], ids, [end]))
    n = len(full) - 1
    starts = np.arange(0, max(n - OVERLAP, 1), WINDOW - OVERLAP)
    at = starts[:, None] + np.arange(WINDOW)
    real = at < n
    real[1:, :OVERLAP] = False
    return full[np.minimum(at, n)], full[np.minimum(at + 1, n)], real


def _log10_scores(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of every text, with the windows of all texts batched together."""
    if not texts:
        return np.zeros(0)
    parts = [_windows(ids, model.end) for ids in texts]
    inputs, targets, real = (np.concatenate([p[i] for p in parts]) for i in range(3))
    owner = np.repeat(np.arange(len(texts)), [len(p[0]) for p in parts])
    sums = np.empty(len(inputs))
    for i in range(0, len(inputs), BATCH):
        classes, wanted, scored = model.class_of[inputs[i : i + BATCH]], targets[i : i + BATCH], real[i : i + BATCH]
        p = _predict(model, _attend(model.weights, classes)["h"], classes, model.class_of[wanted], scored)
        each = np.arange(len(p.at))
        logs = p.group_logits[each, p.group] + p.member_logits[each, p.member] + model.share[wanted.ravel()[p.at]]
        logs -= np.log(_sums(np.exp(p.group_logits)) * _sums(np.exp(p.member_logits)))
        sums[i : i + BATCH] = np.bincount(p.at // WINDOW, logs, len(classes))
    return np.bincount(owner, sums, len(texts)) / np.log(10)


class Lexicon:
    """Frequent words with the log10 of their base probability and their subwords."""

    def __init__(self, words: list[str], logs: np.ndarray, ranks: str):
        self.ranks, self.logs = ranks, logs
        self.place = {w.encode(): i for i, w in enumerate(words)}
        found = encoding(ranks).encode_ordinary_batch([" " + w for w in words], num_threads=1)
        self.sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.subwords = np.fromiter(chain.from_iterable(found), np.int64, self.sizes.sum())

    def places(self, found: list[bytes]) -> np.ndarray:
        """Place of each word in the lexicon, -1 for others."""
        return np.fromiter(map(self.place.get, found, repeat(-1)), np.int64, len(found))

    def split(self, found: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of all words one after another, and how many each word has."""
        encode, others = encoding(self.ranks).encode_ordinary, np.flatnonzero(places < 0)
        more = [encode(" " + found[i].decode()) for i in others.tolist()]
        places = places.copy()
        places[others] = len(self.sizes) + np.arange(len(others))
        known = np.concatenate([self.sizes, np.fromiter(map(len, more), np.int64, len(more))])
        flat = np.concatenate([self.subwords, np.fromiter(chain.from_iterable(more), np.int64)])
        starts, sizes = (np.cumsum(known) - known)[places], known[places]
        return flat[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def _slices(batch: pd.DataFrame, rows: int = 256) -> Iterator[pd.DataFrame]:
    return (batch.iloc[i : i + rows] for i in range(0, len(batch), rows))


def training_windows(ids: np.ndarray, end: int, turn: int, rounds: int) -> np.ndarray:
    """The windows of one text for one round, filled up with -1.

    Over ``rounds`` successive turns, every subword and the end of the text are a target once.
    """
    full = np.concatenate(([end], ids, [end]))
    n = len(full) - 1
    at = np.arange(turn % rounds * WINDOW, n, WINDOW * rounds)[:, None] + np.arange(WINDOW + 1)
    return np.where(at <= n, full[np.minimum(at, n)], -1)


def train(docs: DataFrame, model: Model, lexicon: Lexicon, rounds: int = ROUNDS) -> Model:
    """Train the attention layer on all texts of ``docs``."""
    spark = docs.sparkSession
    shapes = {n: w.shape for n, w in model.weights.items()}
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((model, lexicon))

        def fit(batches: Iterator[pd.DataFrame], shared=shared, number=number) -> Iterator[pd.DataFrame]:
            from pyspark import TaskContext

            start, known = shared.value
            own = replace(start, weights={n: w.copy() for n, w in start.weights.items()})
            rng = np.random.default_rng([number, TaskContext.get().partitionId()])
            moments = {n: (np.zeros_like(w), np.zeros_like(w)) for n, w in own.weights.items()}
            seen = steps = 0
            for batch in chain.from_iterable(_slices(b) for b in batches):
                parts = [split_words(text) for text in batch["text"]]
                every = list(chain.from_iterable(parts))
                ids, sizes = known.split(every, known.places(every))
                cuts = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([*map(len, parts)])[:-1]]
                # Texts of one window take their turn in different rounds, by what they say.
                turns = [number + crc32(b" ".join(part)) for part in parts]
                drawn = np.concatenate(
                    [training_windows(own_ids, own.end, turn, rounds) for own_ids, turn in zip(np.split(ids, cuts), turns, strict=True)]
                )
                rng.shuffle(drawn)
                for i in range(0, len(drawn), 64):
                    block = drawn[i : i + 64]
                    real = block[:, 1:] >= 0
                    classes = own.class_of[np.where(block >= 0, block, own.end)]
                    steps += 1
                    for n, g in _gradients(own, classes[:, :-1], classes[:, 1:], real).items():
                        m, v = moments[n]
                        m += 0.1 * (g - m)
                        v += 0.01 * (g * g - v)
                        own.weights[n] -= 0.01 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)
                seen += len(drawn)
            if seen:
                flat = np.concatenate([own.weights[n].ravel() for n in shapes]).astype(float)
                yield pd.DataFrame({"at": np.arange(len(flat)), "value": flat * seen, "seen": float(seen)})

        fitted = docs.select("text").mapInPandas(fit, "at int, value double, seen double")
        rows = fitted.groupBy("at").agg(F.sum("value") / F.sum("seen")).collect()
        if not rows:
            return model
        flat = np.empty(len(rows), np.float32)
        for at, value in rows:
            flat[at] = value
        ends = np.cumsum([int(np.prod(s)) for s in shapes.values()])
        model = replace(model, weights={n: p.reshape(shapes[n]) for n, p in zip(shapes, np.split(flat, ends[:-1]), strict=True)})
    return model


def score(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Base score and model score of every row of ``(doc_id, text)``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    ranks = ranks or default_ranks()
    spark = docs.sparkSession
    training = docs.where(~is_held_out(F.col("doc_id"))).select("text")
    counts = stored(word_counts(training), "word-counts")
    documents = training.count()
    types, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, types = total + documents, types + bool(documents)
    log_all = float(np.log10(total + 0.1 * (types + 1)))
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    lexicon = Lexicon(frequent["word"].tolist(), np.log10(frequent["n"].to_numpy(float) + 0.1) - log_all, ranks)
    model = train(training, untrained_model(counts, documents, ranks), lexicon)
    shared = spark.sparkContext.broadcast((model, lexicon))
    end_score = float(np.log10(documents + 0.1)) - log_all

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, known = shared.value
        for whole in batches:
            for batch in _slices(whole):
                texts = [split_words(t) for t in batch["text"]]
                n = np.fromiter(map(len, texts), np.int64, len(texts))
                found = list(chain.from_iterable(texts))
                places = known.places(found)
                owner = np.repeat(np.arange(len(texts)), n)
                here = places >= 0
                rare: list[Counter] = [Counter() for _ in texts]
                for at, text in zip(np.flatnonzero(~here).tolist(), owner[~here].tolist(), strict=True):
                    rare[text][found[at]] += 1
                ids, sizes = known.split(found, places)
                cuts = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum(n)[:-1]]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].to_numpy(),
                        "n_words": n,
                        "known": np.bincount(owner[here], minlength=len(texts)),
                        "base": np.bincount(owner[here], known.logs[places[here]], len(texts)) + end_score,
                        "score": _log10_scores(own, np.split(ids, cuts)),
                        "rare": [[{"word": w.decode(), "times": k} for w, k in c.items()] for c in rare],
                    }
                )

    scored = docs.select(filled_id("doc_id").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, n_words long, known long, base double, score double, rare array<struct<word:string,times:long>>"
    )
    scored = scored.withColumn("doc_id", id_again("doc_id")).withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "scored-texts")
    looked_up = (
        scored.select("row", F.inline("rare"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1)) - F.lit(log_all))).alias("more"),
        )
    )
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(documents > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return score(read(spark, folder, "documents"))
