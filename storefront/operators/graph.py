"""Navigation graph of pages and its PageRank.

Transitions are consecutive pageviews of a session. Ordering a session's
pageviews with a window partitioned by session would sort a hot session (a
crawler with a large share of all rows) in one task. Instead rows are range
partitioned by (session, time, id), which splits a hot session over several
tasks; each task emits the pairs inside its sorted slice, and the pairs that
cross slice boundaries are rebuilt from each slice's first and last row, a
table of two rows per task.

PageRank is then power iteration over DataFrames, several rounds per plan,
checkpointed between steps to keep the plan short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import checkpoint_dir, ship_with_tasks

ship_with_tasks(__name__)

SID = "website_session_id"
PVID = "website_pageview_id"
_EDGE_SCHEMA = "kind string, part int, website_session_id bigint, created_at timestamp_ntz, " \
               "website_pageview_id bigint, src string, dst string"


def _slice_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of consecutive rows of one sorted slice, plus its first and last row."""
    prev = None
    first = None
    part = None
    for b in batches:
        if b.empty:
            continue
        if part is None:
            part = int(b["part"].iloc[0])
        if first is None:
            first = b.iloc[:1]
        frame = pd.concat([prev, b], ignore_index=True) if prev is not None else b.reset_index(drop=True)
        nxt = frame.shift(-1)
        same = frame[SID].values[:-1] == frame[SID].values[1:]
        pairs = pd.DataFrame({
            "kind": "pair", "part": part, SID: frame[SID].values[:-1][same],
            "created_at": frame["created_at"].values[:-1][same], PVID: frame[PVID].values[:-1][same],
            "src": frame["pageview_url"].values[:-1][same], "dst": nxt["pageview_url"].values[:-1][same],
        })
        if not pairs.empty:
            yield pairs
        prev = frame.iloc[-1:]
    if first is not None:
        ends = pd.concat([first.assign(kind="first"), prev.assign(kind="last")], ignore_index=True)
        yield pd.DataFrame({"kind": ends["kind"], "part": part, SID: ends[SID], "created_at": ends["created_at"],
                            PVID: ends[PVID], "src": ends["pageview_url"], "dst": None})


def transitions(pageviews: DataFrame, slices: int | None = None) -> DataFrame:
    """(src, dst, weight): consecutive page pairs within sessions, exact repeats
    collapsed and rows missing session, time or URL ignored."""
    spark = pageviews.sparkSession
    slices = slices or max(spark.sparkContext.defaultParallelism, 2)
    rows = (pageviews.where(F.col(SID).isNotNull() & F.col("created_at").isNotNull()
                            & F.col("pageview_url").isNotNull())
            .select(PVID, "created_at", SID, "pageview_url").distinct())
    ordered = (rows.repartitionByRange(slices, SID, "created_at", PVID)
               .sortWithinPartitions(SID, "created_at", PVID)
               .withColumn("part", F.spark_partition_id()))
    emitted = ordered.mapInPandas(_slice_pairs, _EDGE_SCHEMA).checkpoint()
    inner = emitted.where(F.col("kind") == "pair").select("src", "dst")
    ends = emitted.where(F.col("kind") != "pair")
    # Two rows per slice: order them globally and pair each slice's last row
    # with the next slice's first row when both belong to one session.
    order = Window.orderBy(SID, "created_at", PVID, "kind")
    linked = ends.select("kind", SID, "src", F.lead("kind").over(order).alias("next_kind"),
                         F.lead(SID).over(order).alias("next_sid"), F.lead("src").over(order).alias("next_src"))
    crossing = linked.where((F.col("kind") == "last") & (F.col("next_kind") == "first")
                            & (F.col(SID) == F.col("next_sid"))).select("src", F.col("next_src").alias("dst"))
    return inner.unionByName(crossing).groupBy("src", "dst").agg(F.count("*").alias("weight"))


# Largest rank vector (16 bytes per node: id and value) sent to every task.
BROADCAST_RANK_BYTES = 64 * 1024 * 1024


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13,
              max_rounds: int = 2000, rounds_per_step: int = 10) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted ``edges`` (src, dst, weight).

    rank(b) = (1 - d)/N + d * (sum_a rank(a) * w(a,b) / out(a) + D/N), where D
    is the rank held by nodes without out-links. That vector equals x / sum(x)
    for the solution of x = 1 + d * M x, in which the dangling mass is simply
    dropped: summing both equations shows the scale factors agree. Iterating x
    needs no global sum per round, so ``rounds_per_step`` rounds are chained in
    one plan and checkpointed together; iteration stops when a step changes x
    by less than ``tolerance`` relative to its total.

    Nodes are numbered, so a round carries (id, x) pairs only. When the node
    count proves the vector fits in ``BROADCAST_RANK_BYTES`` it is broadcast
    to the tasks holding the links, leaving one shuffle per round (summing
    contributions by target); otherwise both joins shuffle. Nodes with no
    in-link keep x = 1 and are not carried.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    ids = nodes.select("node", F.monotonically_increasing_id().alias("id")).checkpoint()
    n = ids.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (edges.join(out, "src")
             .join(ids.select(F.col("node").alias("src"), F.col("id").alias("a")), "src")
             .join(ids.select(F.col("node").alias("dst"), F.col("id").alias("b")), "dst")
             .select("a", "b", (F.col("weight") / F.col("out")).alias("p")).checkpoint())
    small = n * 16 <= BROADCAST_RANK_BYTES

    def spread(x: DataFrame) -> DataFrame:
        side = F.broadcast(x) if small else x
        return (links.join(side.withColumnRenamed("id", "a"), "a", "left")
                .groupBy(F.col("b").alias("id"))
                .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.coalesce("x", F.lit(1.0)) * F.col("p"))).alias("x")))

    x = spark.createDataFrame([], "id bigint, x double")
    done = 0
    while done < max_rounds:
        step = x
        for _ in range(rounds_per_step):
            step = spread(step)
        step = step.checkpoint()
        done += rounds_per_step
        change = (step.join(x.withColumnRenamed("x", "old"), "id", "full")
                  .agg(F.sum(F.abs(F.coalesce("x", F.lit(1.0)) - F.coalesce("old", F.lit(1.0)))).alias("d"),
                       F.sum(F.coalesce("x", F.lit(1.0))).alias("t")).first())
        x = step
        if change["t"] is None or change["d"] <= tolerance * change["t"]:
            break
    else:
        raise RuntimeError(f"ranks still change after {done} rounds")
    full = ids.join(x, "id", "left").select("node", F.coalesce("x", F.lit(1.0)).alias("x")).checkpoint()
    total = full.agg(F.sum("x")).first()[0]
    return full.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def page_transition_rank(pageviews: DataFrame, damping: float = 0.85, tolerance: float = 1e-13) -> DataFrame:
    """PageRank of every URL in the graph of consecutive pageviews within sessions."""
    kept = pageviews.where(F.col(SID).isNotNull() & F.col("created_at").isNotNull()
                           & F.col("pageview_url").isNotNull())
    nodes = kept.select(F.col("pageview_url").alias("node")).distinct().checkpoint()
    ranks = page_rank(nodes, transitions(kept), damping, tolerance)
    return ranks.select(F.col("node").alias("pageview_url"), "rank")
