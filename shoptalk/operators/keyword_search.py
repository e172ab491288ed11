"""Label texts by very large keyword tables, reading each text once for many keywords.

A rule table of a few dozen keywords compiles to column expressions
(:mod:`shoptalk.functions.rules`).  For thousands or millions of keywords, an Aho-Corasick
automaton finds all keywords in a text in one pass.  An automaton holds a block of the
table, and texts are dealt out in buckets; each pair of block and bucket is one
group of bounded size.
"""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keywords in one automaton, and texts that are searched with it.
BLOCK = 200_000
BUCKET = 200_000


def _search(texts: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """The rules of a block in the texts of a bucket: how many match, and the first."""
    automaton = ahocorasick.Automaton()
    for priority, keyword, label in zip(rules["priority"], rules["keyword"], rules["label"], strict=True):
        automaton.add_word(keyword, (priority, keyword, label))
    automaton.make_automaton()
    rows = []
    for key, text in zip(texts["id"], texts["text"], strict=True):
        found = {match for _, match in automaton.iter(text)} if len(automaton) else ()
        first = min(found, default=(None, None, None))
        rows.append((key, len(found), first[0], first[2]))
    out = pd.DataFrame(rows, columns=["id", "keywords", "priority", "label"])
    return out.astype({"priority": "Int64"})


def label_by_keywords(texts: DataFrame, rules: DataFrame, block: int = BLOCK, bucket: int = BUCKET) -> DataFrame:
    """``(id, label, keywords)`` for each row of ``texts``.

    ``texts`` holds distinct ids with texts that are not null, ``rules`` a ``keyword``, a ``label`` and a
    ``priority`` from 1 on; keywords and priorities are distinct.  A keyword matches where it
    occurs as written.  ``label`` is that of the matching rule with the smallest
    priority, null if none matches; ``keywords`` counts all that match.
    """
    rules = rules.where("keyword != ''")
    last = rules.agg(F.max("priority")).first()[0] or 1
    blocks, buckets = (last - 1) // block + 1, texts.count() // bucket + 1

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    dealt = texts.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"), every(blocks).alias("block"))
    held = rules.select("priority", "keyword", "label", F.floor((F.col("priority") - 1) / block).alias("block"), every(buckets).alias("bucket"))
    cells = [df.groupBy("block", "bucket") for df in (dealt, held)]
    found = cells[0].cogroup(cells[1]).applyInPandas(_search, "id long, keywords long, priority long, label string")
    return found.groupBy("id").agg(F.min_by("label", "priority").alias("label"), F.sum("keywords").alias("keywords"))
