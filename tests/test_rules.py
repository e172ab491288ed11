import pytest

from shoptalk.functions.rules import (
    CATEGORY_RULES,
    LANGUAGE_RULES,
    OFFER_RULES,
    RETAILER_RULES,
    RuleBook,
    first_match,
)

CASES = [
    (RETAILER_RULES, "betsy", "ETSY"),
    (RETAILER_RULES, "lowest", "Lowes"),
    (RETAILER_RULES, "target or walmart", "WALMART"),
    (RETAILER_RULES, "ebay or amazon", "AMAZON"),
    (RETAILER_RULES, "Amazon", None),
    (RETAILER_RULES, "bestbuy", None),
    (RETAILER_RULES, "macy's", None),
    (CATEGORY_RULES, "automobile", "MOBILES"),
    (CATEGORY_RULES, "book a phone", "MOBILES"),
    (CATEGORY_RULES, "warehouse", "HOUSEHOLD"),
    (CATEGORY_RULES, "iPhone", None),
    (CATEGORY_RULES, "ELECTRONICS", None),
    (LANGUAGE_RULES, "fil", "FI"),
    (LANGUAGE_RULES, "fa", "PR"),
    (LANGUAGE_RULES, "pt", "PR"),
    (LANGUAGE_RULES, "en-gb", "EN"),
    (LANGUAGE_RULES, "zh", None),
    (LANGUAGE_RULES, "zh-CN", None),
    (LANGUAGE_RULES, "hi", None),
    (LANGUAGE_RULES, "und", None),
    (OFFER_RULES, "ideal", "OFFERS"),
    (OFFER_RULES, "snapdeal", "OFFERS"),
    (OFFER_RULES, "Deal", None),
    (OFFER_RULES, "sale", None),
    (RETAILER_RULES, "", None),
    (RETAILER_RULES, None, None),
]


@pytest.fixture(scope="module")
def labelled(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(i, v) for i, (_, v, _) in enumerate(CASES)], "i int, v string")
    sets = {id(r): r for r, _, _ in CASES}
    cols = [first_match(F.col("v"), rules).alias(f"r{key}") for key, rules in sets.items()]
    return {r["i"]: r for r in rows.select("i", *cols).collect()}


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_first_match(labelled, idx):
    rules, _, expected = CASES[idx]
    assert labelled[idx][f"r{id(rules)}"] == expected


def test_each_keyword_gives_its_own_label(spark):
    from pyspark.sql import functions as F

    for rules in (RETAILER_RULES, CATEGORY_RULES, OFFER_RULES):
        df = spark.createDataFrame([(kw, label) for kw, label in rules], "kw string, label string")
        got = df.select("label", first_match(F.col("kw"), rules).alias("got")).collect()
        assert all(r["label"] == r["got"] for r in got)


def test_rule_book_from_table_orders_by_priority(spark):
    df = spark.createDataFrame(
        [(2, "retailer", 2, "b", "B"), (1, "retailer", 1, "a", "A"), (3, "offer", 1, "x", "X")],
        "rule_id int, rule_set string, priority int, keyword string, label string",
    )
    book = RuleBook.from_table(df)
    assert book.retailer == (("a", "A"), ("b", "B"))
    assert book.offer == (("x", "X"),)
    assert book.category == ()


def test_rule_tables_of_any_size_are_read_whole(spark):
    df = spark.range(6000).selectExpr(
        "cast(id as int) rule_id", "'retailer' rule_set", "cast(id as int) priority", "'k' || id keyword", "'L' label"
    )
    assert len(RuleBook.from_table(df).retailer) == 6000
