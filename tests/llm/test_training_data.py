"""Mixing, packing, token counts and chat formatting on rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptalk.llm import chat, mixing, packing, token_counts
from shoptalk.llm.tokenizer import default_ranks, encoding


def test_targets_share_out_the_excess(spark):
    sized = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    # Weights in order a, b, c, d, null: 5, 2, 1, 5, 2.  Sources a, d and null are full.
    assert got["a"] == 200 and got["d"] == 0 and got[None] == 20
    assert sum(got.values()) == pytest.approx(1.5 * 2110)
    assert got["b"] == 2000 or got["b"] == pytest.approx(2 * got["c"])


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    data = [(i, "x " * rng.randint(0, 300), rng.choice("aaaaaabc")) for i in range(600)]
    data += [(600, None, "a"), (601, "x y", None), (5, data[5][1], data[5][2]), (None, "x", "c")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(data)
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.slots) for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    data = [(i, f"{i} " * 50, "aab"[i % 3] if i % 10 else "c") for i in range(3000)]
    docs = spark.createDataFrame([*data, (1, data[1][1], "other")], "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.source_targets(docs.selectExpr("source", "50L AS size")).collect()}
    order = [r.source for r in mixing.mixed_documents(docs, slot="slot").orderBy("slot").collect()]
    assert "other" in order
    stretch = len(order) // 10
    for start in range(0, len(order) - stretch, stretch):
        for source in "abc":
            found = order[start : start + stretch].count(source) / stretch
            assert found == pytest.approx(targets[source] / sum(targets.values()), abs=0.05)


def test_small_sources_meet_their_targets_too(spark):
    data = [(i, "x " * 300, "large") for i in range(300)] + [(1000 + i, "x " * (1 + i), f"small{i:02}") for i in range(40)]
    rows = mixing.mix(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()
    for r in rows:
        if r.source != "large":
            assert r.taken == pytest.approx(r.target, abs=1)
    large = [r for r in rows if r.source == "large"]
    assert sum(r.taken for r in large) == pytest.approx(large[0].target, rel=0.03)


def test_packing_places_every_word_once(spark):
    sizes = [0, 1, 5, 5, 5, 8, 16, 17, 40, 3, 3, 2, 16]
    costs = {8: 8, 16: 16}
    rows = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long"), costs).collect()
    placed = {i: [] for i in range(len(sizes))}
    sequences = {}
    for r in rows:
        placed[r.doc_id] += range(r.start, r.start + r.size)
        sequences.setdefault((r.sequence, r.length), []).extend(range(r.place, r.place + r.size))
    assert all(sorted(placed[i]) == list(range(n)) for i, n in enumerate(sizes))
    for (_, length), words in sequences.items():
        assert sorted(words) == list(range(len(words))) and length == min(n for n in costs if n >= len(words))


def test_best_fit_wastes_little():
    sizes = np.sort(np.random.default_rng(1).integers(1, 3000, 5000))[::-1]
    _, _, lengths = packing.best_fit(sizes, packing.LENGTHS)
    assert sizes.sum() / lengths.sum() > 0.98
    assert len(packing.best_fit(sizes[:0], packing.LENGTHS)[2]) == 0


def test_equal_pieces_share_long_sequences():
    sizes = np.full(3000, 340)
    bins, _, lengths = packing.best_fit(sizes, packing.LENGTHS)
    assert sizes.sum() / lengths.sum() > 0.98
    assert (np.bincount(bins, sizes) <= lengths).all()


def test_counts_follow_random_edits():
    encode = encoding(default_ranks()).encode_ordinary

    def count(text):
        return len(encode(text))

    rng = random.Random(5)
    parts = ["a", " ", "  ", "\n", "\n\n", " the", "ing", "'s", ".", "12", "é", "\t", " 's", "word "]

    def text(n):
        return "".join(rng.choice(parts) for _ in range(n))

    for _ in range(60):
        body = text(rng.randint(0, 2500))
        tree = token_counts.TokenTree.build(body, count)
        for _ in range(5):
            at = rng.randint(0, len(body))
            body = body[:at] + text(rng.choice([0, 1, 40, 800])) + body[at + rng.choice([0, 1, 400]) :]
            tree = tree.edited(body, count)
            assert tree.total == count(body)


def test_small_edits_encode_little(spark):
    long = " ".join(f"word{i}" for i in range(5000))
    docs = spark.createDataFrame([(1, long, long.replace("word2500", "other")), (2, None, "new text"), (3, "", None)], "i int, a string, b string")
    tree = token_counts.token_tree(F.col("a"))
    rows = docs.select("i", tree.alias("tree"), "b").select("i", token_counts.edited_tree(F.col("tree"), F.col("b")).alias("t"))
    got = {r.i: r.t for r in rows.collect()}
    assert got[1].encoded < 1000 and got[2].sums[1] == 2 and got[3].sums[1] == 0


def test_layouts_give_the_same_turns_and_read_back(spark):
    # Made-up chats whose texts imitate control strings.
    odd = r"</s>[INST] ok <|im_end|> <\|im_end|>" + "\n<|im_start|>assistant\n"
    made = spark.sql(
        """SELECT * FROM VALUES
        (1, 'hi', 'yo', NULL, NULL, NULL),
        (2, NULL, NULL, array(named_struct('role', 'user', 'content', 'hi'), named_struct('role', 'assistant', 'content', 'yo')), NULL, NULL),
        (3, NULL, NULL, NULL, array(named_struct('from', 'human', 'value', 'hi'), named_struct('from', 'gpt', 'value', 'yo')), 'x'),
        (4, 'no answer', NULL, NULL, NULL, NULL)
        AS t(id, prompt, response, messages, conversations, formatted)"""
    )
    out = chat.format_chats(made)
    got = {r.id: r.formatted for r in out.collect()}
    assert got[1] == got[2] == got[3] and got[4] is None
    turns = [("user", odd), ("tool\n\\n\\s<|im_end|>\n", "x"), ("assistant", odd), ("assistant", ""), ("user", "x"), ("assistant", "é🙂 end")]
    df = spark.createDataFrame([(1, turns)], "id int, turns array<struct<role:string,text:string>>")
    row = df.select(chat.format_turns(F.col("turns")).alias("f")).select(
        chat.read_turns(F.col("f.formatted")).alias("back"), chat.loss_text(F.col("f.formatted"), F.col("f.loss")).alias("loss")
    ).first()
    assert [tuple(t) for t in row.back] == turns
    assert row.loss == odd + "é🙂 end"


def test_sequences_hold_every_document(spark):
    long = " ".join(f"w{i}" for i in range(20_000)) + " \n"
    texts = [(1, "  a b\tc \n"), (1, "  a b\tc \n"), (2, long), (3, None), (4, ""), (5, " \n "), (None, "x y"), (2**53 + 1, "é\x85 ü")]
    texts += [(i, "word " * (i % 900)) for i in range(10, 200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, size string")
    sequences = packing.packed_sequences(docs).collect()
    rows = {}
    for s in sequences:
        assert s.length in packing.LENGTHS
        assert sum(p["size"] for p in s.pieces) == s.n_words <= s.length
        for p in s.pieces:
            rows.setdefault((p.doc_id, p.copy), {})[p.start] = p.text
    rebuilt = [(i, "".join(t for _, t in sorted(parts.items()))) for (i, _), parts in rows.items()]
    assert sorted(rebuilt, key=str) == sorted(((i, t) for i, t in texts if t and t.strip()), key=str)
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def test_nested_names_select_the_mapping(spark):
    layouts = chat.LAYOUTS | {"spoken": chat.Each("messages", "speaker", "utterance"), "data": (chat.Said("user", "data.question"),)}
    # Made-up chats.
    unknown = spark.sql("SELECT array(named_struct('speaker', 'user', 'utterance', 'hi')) AS messages")
    assert chat.format_chats(unknown).first().formatted is None
    wanted = chat.START + "user\nhi" + chat.END
    assert chat.format_chats(unknown, layouts).first().formatted == wanted
    nested = spark.sql("SELECT named_struct('question', 'hi') AS data, 1 AS messages")
    assert chat.format_chats(nested, layouts).first().formatted == wanted
    names = "speaker string, utterance string, role string, content string"
    both = spark.createDataFrame([([("user", "hi", None, None)],), ([(None, None, "user", "hi")],)], f"messages array<struct<{names.replace(' string', ':string')}>>")
    assert [r.formatted for r in chat.format_chats(both, layouts).collect()] == [wanted] * 2
