"""Ordered keyword rules and the column expressions that apply them.

A rule set is an ordered list of (keyword, label) pairs.  A value gets the
label of the first rule whose keyword occurs in it as a case-sensitive
substring, with no word boundaries: ``lowest`` matches ``lowes`` and ``Amazon``
matches nothing.  The rules compile to one chained ``CASE WHEN`` of
``contains`` tests, so labelling runs inside whole-stage code generation with
no Python in the hot path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = tuple[tuple[str, str], ...]

# Default retailer rules, in priority order: (keyword, label).
RETAILER_RULES: Rules = (
    ("amazon", "AMAZON"),
    ("flipkart", "FLIPKART"),
    ("walmart", "WALMART"),
    ("snapdeal", "SNAPDEAL"),
    ("ebay", "EBAY"),
    ("etsy", "ETSY"),
    ("home depot", "HOME DEPOT"),
    ("target", "TARGET"),
    ("best buy", "BEST BUY"),
    ("wayfair", "WAY FAIR"),
    ("macys", "MACYS"),
    ("lowes", "Lowes"),
)

# Default product category rules, in priority order: (keyword, label).
CATEGORY_RULES: Rules = (
    ("electronics", "ELECTRONICS"),
    ("Electronics", "ELECTRONICS"),
    ("mobile", "MOBILES"),
    ("phone", "MOBILES"),
    ("fashion", "FASHION"),
    ("jeans", "FASHION"),
    ("shirt", "FASHION"),
    ("book", "BOOKS"),
    ("beauty", "BEAUTY"),
    ("makeup", "BEAUTY"),
    ("cosmetics", "BEAUTY"),
    ("home", "HOUSEHOLD"),
    ("house", "HOUSEHOLD"),
)

# Default language-code relabelling rules, in priority order: (code substring, label).
LANGUAGE_RULES: Rules = (
    ("en", "EN"),
    ("ja", "JP"),
    ("es", "ES"),
    ("fr", "FR"),
    ("it", "IT"),
    ("ru", "RU"),
    ("ar", "AR"),
    ("cs", "CZ"),
    ("da", "DN"),
    ("de", "DE"),
    ("el", "GK"),
    ("fa", "PR"),
    ("fi", "FI"),
    ("fil", "FL"),
    ("he", "HE"),
    ("hu", "HU"),
    ("id", "IN"),
    ("ko", "KR"),
    ("msa", "MSA"),
    ("nl", "NL"),
    ("no", "NO"),
    ("pl", "PO"),
    ("pt", "PR"),
    ("ro", "RO"),
    ("sv", "SE"),
    ("th", "Thai"),
    ("tr", "TR"),
    ("uk", "UK"),
    ("ur", "Urdu"),
    ("vi", "VI"),
    ("zh-cn", "ZH CN"),
    ("zh-tw", "ZH TW"),
)

# Default offer-wording rules, in priority order: (keyword, label).
OFFER_RULES: Rules = (
    ("offer", "OFFERS"),
    ("deal", "OFFERS"),
    ("exclusive", "OFFERS"),
    ("best deal", "OFFERS"),
    ("best offer", "OFFERS"),
)

RULE_SETS = ("retailer", "category", "language", "offer")


@dataclass(frozen=True)
class RuleBook:
    """The four rule sets used to label posts."""

    retailer: Rules = RETAILER_RULES
    category: Rules = CATEGORY_RULES
    language: Rules = LANGUAGE_RULES
    offer: Rules = OFFER_RULES
    # The rule table's rows as read, (rule_id, rule_set, priority, keyword, label).
    rows: tuple = field(default=(), compare=False, hash=False)

    def rules(self, rule_set: str) -> Rules:
        return getattr(self, rule_set)

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "RuleBook":
        """Build the rule book from a ``keyword_rules`` table.

        Rules are ordered by priority within their rule set.  The table is
        configuration that does not grow with the posts, so it is read whole.
        """
        rows = rules_df.select("rule_id", "rule_set", "priority", "keyword", "label").collect()
        by_set: dict[str, list] = {name: [] for name in RULE_SETS}
        for r in rows:
            if r.rule_set in by_set and r.keyword is not None:
                by_set[r.rule_set].append(r)
        for name in RULE_SETS:
            by_set[name].sort(key=lambda r: (r.priority, r.rule_id))
        ordered = sorted(rows, key=lambda r: (r.rule_set or "", r.priority or 0, r.rule_id or 0))
        return cls(
            **{name: tuple((r.keyword, r.label) for r in by_set[name]) for name in RULE_SETS},
            rows=tuple(tuple(r) for r in ordered),
        )


def contains_any(col: Column, keywords) -> Column:
    """True when any keyword occurs in ``col``; null for a null input."""
    keywords = list(keywords)
    if not keywords:
        return F.when(col.isNotNull(), F.lit(False))
    test = col.contains(keywords[0])
    for kw in keywords[1:]:
        test = test | col.contains(kw)
    return test


def first_match(col: Column, rules: Rules) -> Column:
    """Label of the first rule whose keyword occurs in ``col``.

    A searched ``CASE`` with no ``ELSE``: null when nothing matches or the
    input is null.  Consecutive rules with one label are folded into one
    branch, which keeps the expression short without changing its result.
    """
    groups: list[tuple[str, list[str]]] = []
    for keyword, label in rules:
        if groups and groups[-1][0] == label:
            groups[-1][1].append(keyword)
        else:
            groups.append((label, [keyword]))
    if not groups:
        return F.lit(None).cast("string")
    expr = None
    for label, keywords in groups:
        cond = contains_any(col, keywords)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def matching_labels(col: Column, rules: Rules) -> Column:
    """Every distinct label with a keyword occurring in ``col``, in rule order.

    An empty array when nothing matches, null for a null input.
    """
    labels: dict[str, list[str]] = {}
    for keyword, label in rules:
        labels.setdefault(label, []).append(keyword)
    if not labels:
        return F.when(col.isNotNull(), F.array().cast("array<string>"))
    hits = [F.when(contains_any(col, kws), F.lit(label)) for label, kws in labels.items()]
    return F.when(col.isNotNull(), F.array_compact(F.array(*hits)))
