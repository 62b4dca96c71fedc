"""Approximate nearest neighbours by cosine: a tree of k-means centres, searched best bin first.

The tree is fitted to a bounded sample; every vector is then filed under a leaf. A query walks the tree with a priority
queue that always opens the nearest node not yet opened, so leaves come in order of promise. How many leaves a query visits
is calibrated: for a set of queries the exact neighbours among all vectors are found, and visits widen until the wanted
share of those neighbours lies in the visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storefront.llm.exchange import slots
from storefront.llm.sampling import bounded_sample
from storefront.llm.vectors import USABLE, in_blocks, matrix, norms
from storefront.session import checkpoint_dir, ship_with_tasks

BRANCHES = 8
LEAF = 64  # sampled vectors in a leaf, at most
BLOCK = 1024


@dataclass
class Tree:
    """Node ``i`` has ``centres[i]`` and ``children[i]``; a leaf has no children. Node 0 is the root."""

    centres: list[np.ndarray]
    children: list[list[int]]


def k_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """The cluster of each row of ``x`` (unit vectors), from centres spread over the data."""
    centres = x[:1]
    far = 1 - x @ centres[0]
    while len(centres) < k:
        centres = np.vstack([centres, x[far.argmax()]])
        far = np.minimum(far, 1 - x @ centres[-1])
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        for c in range(k):
            total = x[own == c].sum(0)
            if total.any():
                centres[c] = total / np.sqrt(total @ total)
    return (x @ centres.T).argmax(1)


def build(x: np.ndarray) -> Tree:
    tree, waiting = Tree([x.mean(0)], [[]]), [(0, x)]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) > LEAF:
            own = k_means(rows, BRANCHES)
            if len(np.unique(own)) > 1:
                for c in np.unique(own):
                    centre = rows[own == c].sum(0)
                    tree.centres.append(centre / max(np.sqrt(centre @ centre), 1e-12))
                    tree.children.append([])
                    tree.children[node].append(len(tree.centres) - 1)
                    waiting.append((len(tree.centres) - 1, rows[own == c]))
    return tree


def leaf_of(x: np.ndarray, tree: Tree) -> np.ndarray:
    """The leaf that each vector is filed under: the nearest child at every level."""
    out, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        if not len(rows):
            continue
        if not tree.children[node]:
            out[rows] = node
            continue
        best = (x[rows] @ np.array([tree.centres[c] for c in tree.children[node]]).T).argmax(1)
        waiting += [(child, rows[best == c]) for c, child in enumerate(tree.children[node])]
    return out


def leaves_in_order(x: np.ndarray, tree: Tree, most: int, filed: dict[int, int], enough: int = 0) -> list[int]:
    """The first ``most`` leaves that a best-bin-first search from ``x`` opens, or more until they hold ``enough`` vectors.

    ``filed`` counts the vectors of each leaf.
    """
    found, queue, near, held = [], [(0.0, 0)], np.array(tree.centres) @ x, 0
    while queue and (len(found) < most or held < enough):
        _, node = heapq.heappop(queue)
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-near[child], child))
        else:
            found.append(node)
            held += filed.get(node, 0)
    return found


def best_in_block(queries: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, cosine`` of each query's ``k`` nearest rows and of all that tie with them."""
    scores = (queries / norms(queries)[:, None]) @ (x / norms(x)[:, None]).T
    limit = np.partition(scores, -k, axis=1)[:, -k] if len(x) > k else np.full(len(queries), -2.0)
    query, row = np.nonzero(scores >= limit[:, None] - 1e-9)
    exact = (queries[query] * x[row]).sum(1) / (norms(queries)[query] * norms(x)[row])
    order = np.lexsort((-exact, query))
    query, row, exact = query[order], row[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    last = exact[np.searchsorted(query, query) + np.minimum(k, np.bincount(query, minlength=len(queries))[query]) - 1]
    keep = (place < k) | (exact == last)
    return query[keep], row[keep], exact[keep]


def search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """``query, node, score`` from rows with lists ``queries``, ``query_vectors``, ``nodes``, ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                part = lambda name: b[name].slice(i, 1).flatten()
                query, row, score = best_in_block(matrix(part("query_vectors")), matrix(part("vectors")), k)
                yield pa.RecordBatch.from_arrays([part("queries").take(pa.array(query)), part("nodes").take(pa.array(row)), pa.array(score)], ["query", "node", "score"])

    return blocks.select("queries", "query_vectors", "nodes", "vectors").mapInArrow(run, "query long, node long, score double")


def nearest(embeddings: DataFrame, is_query: str, k: int = 5, recall: float = 0.97, sample: int = 20_000, calibration: int = 200) -> DataFrame:
    """The ``k`` nearest other rows of each row that satisfies the SQL condition ``is_query``.

    ``embeddings``: ``vec_id``, ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the cosine in
    doubles); ties go to the smaller ``vec_id``. Vectors that are null, zero, or hold null or non-finite components, and
    rows without ``vec_id``, take no part. Vectors of different lengths have no cosine: each length is searched on its own,
    with a tree fitted to about ``sample`` of its vectors; about ``calibration`` of its queries decide how many leaves to
    visit for a ``recall`` of exact neighbours.
    """
    for module in ("storefront.llm.words", "storefront.llm.vectors", __name__):
        ship_with_tasks(module)
    checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.where("vec_id is not null").where(USABLE).select("vec_id", "embedding", F.expr(is_query).alias("asks"), F.size("embedding").alias("d"))
    asked = rows.groupBy("d").agg(F.max("asks").alias("asks")).where("asks").orderBy("d").collect()
    found = [nearest_of_length(rows.where(F.col("d") == d), d, k, recall, sample, calibration) for d in [r.d for r in asked] or [1]]
    return reduce(DataFrame.union, found)


def nearest_of_length(rows: DataFrame, length: int, k: int, recall: float, sample: int, calibration: int) -> DataFrame:
    """``nearest`` for usable vectors of one length: ``vec_id``, ``embedding``, ``asks``."""
    spark = rows.sparkSession
    rows = rows.select("vec_id", "asks", "embedding", F.xxhash64("embedding").alias("node"))

    # Equal vectors are searched once. Of their ids only the k + 1 smallest can be among anyone's k nearest.
    nodes = rows.groupBy("node").agg(F.first("embedding").alias("embedding"), F.max("asks").alias("asks")).checkpoint()
    first_ids = rows.select("node", "vec_id").withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("nth") <= k + 1).drop("nth")

    unit = np.array([r.embedding for r in bounded_sample(nodes, sample, "node").select("embedding").collect()], float).reshape(-1, length)
    tree = build(unit / norms(unit)[:, None]) if len(unit) else Tree([np.ones(1)], [[]])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b["embedding"])
            yield b.append_column("leaf", pa.array(leaf_of(x / norms(x)[:, None], tree) if len(x) else np.zeros(0, np.int64)))

    kind = nodes.schema["embedding"].dataType.simpleString()
    filed = nodes.mapInArrow(file, f"node long, embedding {kind}, asks boolean, leaf long").checkpoint()
    visits = calibrate(filed, tree, k, recall, calibration)
    sizes = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}  # the tree's leaves, bounded by the sample

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b["embedding"])
            order = [leaves_in_order(v, tree, visits, sizes, k + 1) for v in x / norms(x)[:, None]]
            row = np.repeat(np.arange(len(x)), [len(o) for o in order])
            yield pa.RecordBatch.from_arrays([pa.array(np.array([leaf for o in order for leaf in o], np.int64)), b["node"].take(pa.array(row)), b["embedding"].take(pa.array(row))], ["leaf", "node", "embedding"])

    n = slots(spark)
    asked = filed.where("asks").select("node", "embedding").mapInArrow(visit, f"leaf long, node long, embedding {kind}")
    asked = in_blocks(asked, "leaf", ["node"], ["node", "embedding"], BLOCK, n).select("leaf", F.col("node").alias("queries"), F.col("embedding").alias("query_vectors"))
    held = in_blocks(filed.select("leaf", "node", "embedding"), "leaf", ["node"], ["node", "embedding"], BLOCK, n).select("leaf", F.col("node").alias("nodes"), F.col("embedding").alias("vectors"))
    found = search_blocks(asked.join(held, "leaf"), k + 1)

    # The k + 1 best nodes hold the k nearest rows besides the query's own.
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    candidates = found.withColumn("nth", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("nth") <= k + 1).drop("nth")
    candidates = candidates.join(first_ids, "node").withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= k + 1)
    lists = candidates.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    answers = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).distinct().join(lists, "query")
    others = answers.select("query_id", F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k).alias("near"))
    return others.select("query_id", F.posexplode("near").alias("rank", "x")).select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")


def calibrate(filed: DataFrame, tree: Tree, k: int, recall: float, queries: int) -> int:
    """The number of leaves whose visit finds ``recall`` of the exact neighbours of about ``queries`` queries."""
    asked = bounded_sample(filed.where("asks"), queries, "node").select("node", "embedding").collect()
    if not asked:
        return 1
    ids, x = np.array([r.node for r in asked]), np.array([r.embedding for r in asked], float)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                query, row, score = best_in_block(x, matrix(b["embedding"]), k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(query), b["leaf"].take(pa.array(row)), pa.array(score)], ["query", "leaf", "score"])

    place = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    near = filed.select("embedding", "leaf").mapInArrow(exact, "query long, leaf long, score double").withColumn("nth", F.row_number().over(place))
    n_leaves = sum(not c for c in tree.children)
    order = [{leaf: i + 1 for i, leaf in enumerate(leaves_in_order(v, tree, n_leaves, {}))} for v in x / norms(x)[:, None]]
    # The nearest of all is the query itself.
    needed = sorted(order[r.query][r.leaf] for r in near.where(F.col("nth").between(2, k + 1)).collect())
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1
