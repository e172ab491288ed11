"""Conversation graphs: who mentions whom, communities, influence, reply threads
and repost cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, first_match
from shoptalk.operators.dedup import current_copies
from shoptalk.operators.graph import connected_components, core_numbers, pagerank, tree_roots
from shoptalk.operators.ranking import global_rank
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.sources.tables import read_tweets


def mention_graph_edges(raw: DataFrame) -> DataFrame:
    """Weighted account-to-account edges from mentions, replies and reposts.

    Each current post links its author to every distinct other account it
    mentions, replies to or reposts; ``posts`` counts the posts giving an edge.
    """
    targets = F.concat(
        F.coalesce(F.col("entities.user_mentions.id"), F.array().cast("array<bigint>")),
        F.array(F.col("in_reply_to_user_id"), F.col("retweeted_status.user.id")),
    )
    posts = current_copies(
        raw, keep=[F.col("user.id").alias("src"), targets.alias("targets")]
    ).where(F.col("src").isNotNull())
    others = F.filter("targets", lambda t: t.isNotNull() & (t != F.col("src")))
    linked = posts.select("id", "src", F.explode(F.array_distinct(others)).alias("dst"))
    return linked.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("posts"))


def account_components(edges: DataFrame) -> DataFrame:
    """Connected components of the mention graph taken as undirected."""
    labels = connected_components(edges.select("src", "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def account_influence_rank(edges: DataFrame) -> DataFrame:
    """PageRank of accounts over the mention graph weighted by posts."""
    scores = pagerank(edges.select("src", "dst", F.col("posts").alias("weight")))
    ranked = global_rank(scores, [F.desc("score"), F.asc("node")])
    return ranked.select(F.col("node").alias("user_id"), "score", "rank")


def account_core_numbers(edges: DataFrame) -> DataFrame:
    """How deep inside the mention graph each account sits: its neighbours and its core number."""
    return core_numbers(edges.select("src", "dst")).withColumnRenamed("node", "user_id")


def _ids_and_links(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    ids = raw.select("id").distinct()
    links = (
        raw.select("id", F.col("retweeted_status.id").alias("to"))
        .unionByName(raw.select("id", F.col("in_reply_to_status_id").alias("to")))
        .where(F.col("to").isNotNull())
        .distinct()
    )
    present = links.join(ids.withColumnRenamed("id", "to"), "to", "left_semi")
    return ids, present


def reply_thread_depth(raw: DataFrame) -> DataFrame:
    """For every post in a reply thread: the thread's root post and the hops from it."""
    ids = raw.select("id").distinct()
    parent_of = (
        raw.where(F.col("in_reply_to_status_id").isNotNull())
        .groupBy("id")
        .agg(F.min("in_reply_to_status_id").alias("parent"))
        .join(ids.withColumnRenamed("id", "parent"), "parent", "left_semi")
    )
    nodes = ids.join(parent_of, "id", "left").select(F.col("id").alias("node"), "parent")
    roots = tree_roots(nodes)
    threads = roots.where(F.col("depth") > 0).select("root").distinct()
    return roots.join(threads, "root", "left_semi").select(
        F.col("node").alias("tweet_id"), F.col("root").alias("root_id"), F.col("depth").cast("int")
    )


def repost_cascades(raw: DataFrame) -> DataFrame:
    """Connected groups of posts linked by reposts and replies, with their sizes."""
    _, links = _ids_and_links(raw)
    labels = connected_components(links.select(F.col("id").alias("src"), F.col("to").alias("dst")))
    members = labels.select(F.col("node").alias("id"), F.col("component").alias("cascade_id"))
    authors = (
        raw.select("id", F.col("user.id").alias("user_id"))
        .join(members, "id")
        .groupBy("cascade_id")
        .agg(F.count_distinct("user_id").alias("authors"))
    )
    linking = links.select("id").distinct().withColumn("links_out", F.lit(True))
    sized = (
        members.join(linking, "id", "left")
        .groupBy("cascade_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.min(F.when(F.col("links_out").isNull(), F.col("id"))).alias("root_id"),
        )
    )
    return sized.join(authors, "cascade_id").select("cascade_id", "posts", "authors", "root_id")


def cascade_reach_by_retailer(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Per retailer: the cascades rooted at its posts, their posts, largest and authors."""
    cascades = repost_cascades(raw)
    label = F.when(F.col("text").isNotNull(), first_match(F.col("text"), book.retailer))
    roots = (
        current_copies(raw, keep=[label.alias("ecomsite")])
        .where(F.col("ecomsite").isNotNull())
        .withColumnRenamed("id", "root_id")
    )
    return (
        cascades.join(roots, "root_id")
        .groupBy("ecomsite")
        .agg(
            F.count(F.lit(1)).alias("cascades"),
            F.sum("posts").cast("long").alias("posts"),
            F.max("posts").alias("largest"),
            F.sum("authors").cast("long").alias("authors"),
        )
    )


def mention_graph_edges_job(spark, folder: str) -> DataFrame:
    return mention_graph_edges(read_tweets(spark, folder))


def account_components_job(spark, folder: str) -> DataFrame:
    return account_components(mention_graph_edges(read_tweets(spark, folder)))


def account_influence_rank_job(spark, folder: str) -> DataFrame:
    return account_influence_rank(mention_graph_edges(read_tweets(spark, folder)))


def account_core_numbers_job(spark, folder: str) -> DataFrame:
    return account_core_numbers(mention_graph_edges(read_tweets(spark, folder)))


def reply_thread_depth_job(spark, folder: str) -> DataFrame:
    return reply_thread_depth(read_tweets(spark, folder))


def repost_cascades_job(spark, folder: str) -> DataFrame:
    return repost_cascades(read_tweets(spark, folder))


def cascade_reach_by_retailer_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return cascade_reach_by_retailer(tweets, book)
