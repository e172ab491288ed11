"""Graph operators against brute-force answers on small made-up graphs."""

import random
import re

import numpy as np

from shoptalk.operators.graph import connected_components, core_numbers, pagerank, tree_roots

EDGES = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 3), (10, 11), (11, 12), (12, 10), (20, 21)]


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components(spark):
    df = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == brute_components(EDGES)


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 1.0), (2, 3, 2.0), (2, 1, 1.0), (3, 1, 1.0), (4, 3, 1.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    nodes = sorted({n for e in edges for n in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = {}
    for s, _, w in edges:
        out_w[s] = out_w.get(s, 0.0) + w
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(score[idx[v]] for v in nodes if v not in out_w)
        new += 0.85 * dangling / n
        for s, d, w in edges:
            new[idx[d]] += 0.85 * score[idx[s]] * w / out_w[s]
        if np.abs(new - score).sum() < 1e-12:
            score = new
            break
        score = new
    for v in nodes:
        assert abs(got[v] - score[idx[v]]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_tree_roots_and_cycles(spark):
    parents = [(1, None), (2, 1), (3, 2), (4, 3), (5, 1), (6, None), (7, 8), (8, 7), (9, 7)]
    df = spark.createDataFrame(parents, "node bigint, parent bigint")
    got = {r["node"]: (r["root"], r["depth"]) for r in tree_roots(df).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 1), 6: (6, 0)}


def test_influence_rank_on_stored_posts(spark, sf0001):
    from shoptalk.plans.graphs import account_influence_rank, mention_graph_edges
    from shoptalk.sources.tables import read_tweets

    edges = mention_graph_edges(read_tweets(spark, sf0001)).collect()
    got = {r["user_id"]: (r["score"], r["rank"]) for r in account_influence_rank(
        spark.createDataFrame(edges, "src bigint, dst bigint, posts bigint")
    ).collect()}
    nodes = sorted({e["src"] for e in edges} | {e["dst"] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = {}
    for e in edges:
        out_w[e["src"]] = out_w.get(e["src"], 0) + e["posts"]
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * sum(score[idx[v]] for v in nodes if v not in out_w) / n
        for e in edges:
            new[idx[e["dst"]]] += 0.85 * score[idx[e["src"]]] * e["posts"] / out_w[e["src"]]
        done = np.abs(new - score).sum() < 1e-13
        score = new
        if done:
            break
    assert all(abs(got[v][0] - score[idx[v]]) < 1e-8 for v in nodes)
    order = sorted(nodes, key=lambda v: (-got[v][0], v))
    assert [got[v][1] for v in order] == list(range(1, n + 1))


def peeled(edges):
    """Core numbers by taking away the node with the fewest neighbours, one after another."""
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    counts, cores, k = {n: len(x) for n, x in near.items()}, {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        cores[node] = (counts[node], k)
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def test_core_numbers_match_peeling(spark):
    rng = random.Random(4)
    hub = [(0, n) for n in range(1, 60)]
    dense = [(a, b) for a in range(1, 9) for b in range(1, 9)]
    chain = [(n, n + 1) for n in range(100, 115)]
    edges = EDGES + hub + dense + chain + [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    got = core_numbers(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert {r["node"]: (r["neighbours"], r["core"]) for r in got} == peeled(edges)
    assert core_numbers(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_size_estimates_stay_real_over_many_rounds(spark, capsys):
    # On a path, core numbers fall by one node from each end a round.
    path = spark.createDataFrame([(i, i + 1) for i in range(15)], "src long, dst long")
    cores = core_numbers(path)
    cores.explain("cost")
    sizes = re.findall(r"sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out)
    assert sizes
    assert set(sizes) <= {"B", "KiB"}
    assert {r.core for r in cores.collect()} == {1}
