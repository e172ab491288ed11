"""Rule-based document quality as a short-circuit cascade.

Each rule says when a text is rejected.  A document is kept when no rule
rejects it, so the order of the rules does not change the verdict, only the
work: :func:`order_rules` measures on a sample what each rule costs and how
many texts it rejects, and puts the rules with the most rejections per second
first.  The cascade is one ``CASE`` expression, which stops at the first rule
that rejects; the features of later rules are then never computed.

Null texts count as empty, and empty texts are rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.llm.common import WORD, bind, read, words

SYMBOLS = "#*$%&|<>"


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _repeated_window_words(w: Column) -> Column:
    """Words inside a window of three words that occurs at least twice in the text.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs puts
    equal windows side by side; the positions that repeat then cover up to three
    words each, fewer where the next one overlaps.
    """
    hashes = F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
        1,
        F.greatest(F.size(w) - 2, F.lit(0)),
    )

    def same(s: Column, i: Column, j: Column) -> Column:
        return F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    def repeats(s: Column) -> Column:
        at = F.transform(s, lambda x, i: F.when(same(s, i, i - 1) | same(s, i, i + 1), x["i"]))
        return bind(F.array_sort(F.array_compact(at)), covered)

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            bind(pairs, repeats)
        )

    return bind(hashes, count)


#: What rules may ask of a text: feature name to expression over the text and its words.
FEATURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, w: F.size(w),
    "word_chars": lambda text, w: F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
    "n_symbols": lambda text, w: F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
    "n_lines": lambda text, w: F.size(_lines(text)),
    "n_dup_lines": lambda text, w: bind(
        _lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))
    ),
    "n_repeat_words": lambda text, w: bind(w, _repeated_window_words),
    "n_letter_words": lambda text, w: F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))),
    "n_ellipsis_lines": lambda text, w: F.size(
        F.filter(_lines(text), lambda x: x.rlike(r"(\.\.\.|…)\s*$"))
    ),
    "n_bullet_lines": lambda text, w: F.size(
        F.filter(_lines(text), lambda x: x.rlike(r"^\s*[-*•‣◦]\s"))
    ),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function from feature name to column and returns a condition."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda f: f("n_words") < 50),
    Rule("repeated_words", lambda f: 100 * f("n_repeat_words") > 50 * f("n_words")),
)

RULES = (
    Rule("symbols", lambda f: 10 * f("n_symbols") > f("n_words")),
    Rule("word_length", lambda f: ~f("word_chars").between(3 * f("n_words"), 10 * f("n_words"))),
    Rule("repeated_lines", lambda f: 10 * f("n_dup_lines") > 4 * f("n_lines")),
    Rule("few_letters", lambda f: 10 * f("n_letter_words") < 8 * f("n_words")),
    Rule("ellipses", lambda f: 10 * f("n_ellipsis_lines") > 3 * f("n_lines")),
    Rule("bullets", lambda f: 10 * f("n_bullet_lines") > 9 * f("n_lines")),
)


def _features(text: Column, w: Column, known: Sequence[str] = ()) -> Callable[[str], Column]:
    return lambda name: F.col(name) if name in known else FEATURES[name](text, w)


@dataclass(frozen=True)
class Measured:
    rule: Rule
    seconds: float
    rejected: int


def measure_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000
) -> list[Measured]:
    """Cost and rejections of every rule on about ``sample_rows`` documents.

    The sample only steers the order of evaluation, never a verdict.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = (
        docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .sample(fraction, seed=17)
        .withColumn("_words", words(F.col("_text")))
        .persist()
    )
    try:
        feature = _features(F.col("_text"), F.col("_words"))

        def timed(condition: Column) -> tuple[float, int]:
            began = time.perf_counter()
            hits = sample.agg(F.count_if(condition)).first()[0]
            return time.perf_counter() - began, hits

        timed(F.lit(False))
        floor = min(timed(F.length("_text") < 0)[0] for _ in range(2))
        out = []
        for rule in rules:
            runs = [timed(rule.rejects(feature)) for _ in range(2)]
            out.append(Measured(rule, max(min(s for s, _ in runs) - floor, 1e-4), runs[0][1]))
        return out
    finally:
        sample.unpersist()


def order_rules(measured: Sequence[Measured]) -> list[Rule]:
    """Rules by rejections per second of cost, best first; cheaper first among equals."""
    ranked = sorted(measured, key=lambda m: (-m.rejected / m.seconds, m.seconds))
    return [m.rule for m in ranked]


def first_rejection(rules: Sequence[Rule], feature: Callable[[str], Column]) -> Column:
    """Name of the first rule that rejects, null if none does; later rules are not evaluated."""
    if not rules:
        return F.lit(None).cast("string")
    cases = F.when(rules[0].rejects(feature), rules[0].name)
    for rule in rules[1:]:
        cases = cases.when(rule.rejects(feature), rule.name)
    return cases


def keep_good(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + RULES
) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    ordered = order_rules(measure_rules(docs, rules, text))
    body = F.coalesce(F.col(text), F.lit(""))
    verdict = bind(words(body), lambda w: first_rejection(ordered, _features(body, w)))
    return docs.where(verdict.isNull())


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the base counts, ``base_failed`` and ``kept``.

    Columns of these names are replaced.  The base counts are computed for every
    document; the rules beyond them run as a cascade on documents that pass the
    base rules.
    """
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ordered = order_rules(measure_rules(docs, RULES, text))
    inner = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in {*base, "base_failed", "kept"}]).alias("_row"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    ).withColumn("_words", words(F.col("_text")))
    feature = _features(F.col("_text"), F.col("_words"))
    counted = inner.select("_row", "_text", "_words", *[feature(c).cast("long").alias(c) for c in base])
    feature = _features(F.col("_text"), F.col("_words"), base)
    failed = BASE_RULES[0].rejects(feature) | BASE_RULES[1].rejects(feature)
    return counted.withColumn("base_failed", failed).select(
        "_row.*",
        *base,
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(first_rejection(ordered, feature).isNull()).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return assess(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
