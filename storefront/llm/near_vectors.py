"""Near duplicates among embeddings: all pairs at or above a cosine, by tiled comparison in principal-component order.

Vectors are rotated to principal components, so that their leading dimensions carry most of a product. They are sorted by
the first component and cut into tiles; tiles too far apart in it are never compared. Within two tiles the products of the
leading dimensions are summed first. What the rest can add is at most the product of the suffix norms: vectors that cannot
reach the threshold with any partner leave, and the comparison stops when none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.components import connected_components
from storefront.llm.exchange import slots
from storefront.llm.sampling import bounded_sample
from storefront.llm.vectors import USABLE, in_blocks, matrix, norms
from storefront.session import checkpoint_dir, ship_with_tasks

TILE = 1024
STEP = 16  # dimensions added between two tests of the bound
ROUNDING = 1e-9


def rotation(vectors: np.ndarray) -> np.ndarray:
    """Columns are the principal directions, the strongest first."""
    unit = vectors / norms(vectors)[:, None]
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def links(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    na, nb = norms(a), norms(b)
    x, y = a / na[:, None] @ axes, b / nb[:, None] @ axes
    i, j, sums = np.arange(len(x)), np.arange(len(y)), np.zeros((len(x), len(y)))
    for at in range(0, x.shape[1], STEP):
        sums = sums + x[i, at : at + STEP] @ y[j, at : at + STEP].T
        rest = norms(x[i, at + STEP :])[:, None] * norms(y[j, at + STEP :])[None, :]
        possible = sums + rest >= threshold - ROUNDING
        keep_i, keep_j = possible.any(1), possible.any(0)
        if not keep_i.any():
            return i[:0], j[:0]
        i, j, sums, possible = i[keep_i], j[keep_j], sums[np.ix_(keep_i, keep_j)], possible[np.ix_(keep_i, keep_j)]
    row, column = np.nonzero(possible)
    near = np.abs(sums[row, column] - threshold) <= 2 * ROUNDING
    row, column, near = i[row], j[column], near
    # Rotation rounds: pairs at the threshold are decided on the vectors as given.
    exact = (a[row[near]] * b[column[near]]).sum(1) / (na[row[near]] * nb[column[near]]) >= threshold
    near[near] = ~exact
    return row[~near], column[~near]


def near_vectors(embeddings: DataFrame, threshold: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``, and group them by links.

    ``embeddings``: ``vec_id``, ``embedding``, ``label``. Returns a row per row: ``vec_id``; ``n_links``, the other rows
    linked with it directly; ``component_id``, the smallest ``vec_id`` reachable by links; ``kept``, whether that is its own.
    Rows without a label or whose vector is null, zero, or has null or non-finite components link with nothing; vectors of
    different lengths never link. The principal axes come from about ``sample`` vectors; they change the speed, not the result.
    """
    for module in ("storefront.llm.words", "storefront.llm.vectors", __name__):
        ship_with_tasks(module)
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    rows = embeddings.select("vec_id", "embedding", F.when(F.col("label").isNotNull() & F.expr(USABLE), F.xxhash64("label", F.size("embedding"), "embedding")).alias("node"),
                             F.xxhash64("label", F.size("embedding")).alias("area"))
    # Equal vectors are one node with many copies.
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("area").alias("area"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = nodes.checkpoint()
    axes = {}
    for r in bounded_sample(nodes, sample, "node").groupBy(F.size("embedding").alias("d")).agg(F.collect_list("embedding").alias("x")).collect():
        axes[r.d] = rotation(np.array(r.x, float))

    def add_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, place = b["embedding"].value_lengths().to_numpy(), np.zeros(b.num_rows)
            for d in np.unique(sizes):
                own = np.flatnonzero(sizes == d)
                x = matrix(b["embedding"].take(pa.array(own)))
                place[own] = x @ axes.get(int(d), np.eye(int(d)))[:, 0] / norms(x)
            yield b.append_column("place", pa.array(place))

    placed = nodes.select("node", "area", "embedding", "copies").mapInArrow(add_place, f"node long, area long, embedding {nodes.schema['embedding'].dataType.simpleString()}, copies long, place double")
    tiles = in_blocks(placed, "area", ["place", "node"], ["node", "embedding", "copies", "place"], TILE, slots(spark)).checkpoint()

    # Unit vectors with cosine >= t differ by at most sqrt(2 - 2 t) in any direction: only tiles that near can hold links.
    reach = float(np.sqrt(2 - 2 * threshold)) + ROUNDING
    span = tiles.select("area", "block", F.array_min("place").alias("low"), F.array_max("place").alias("high"))
    stripe = lambda low, high: F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))
    left = span.select("area", F.col("block").alias("a"), stripe(F.col("low") - reach, F.col("high") + reach).alias("stripe"))
    right = span.select("area", F.col("block").alias("b"), stripe(F.col("low"), F.col("high")).alias("stripe"))
    pairs = left.join(right, ["area", "stripe"]).where("a <= b").select("a", "b").distinct()
    side = lambda name: tiles.select(F.col("block").alias(name), F.struct("node", "embedding", "copies").alias(f"tile_{name}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tile = {}
                for name in "ab":
                    own = batch[f"tile_{name}"].slice(k, 1).flatten()
                    tile[name] = (own[0].flatten().to_numpy(), matrix(own[1].flatten()), own[2].flatten().to_numpy())
                (node_a, x, copies_a), (node_b, y, copies_b) = tile["a"], tile["b"]
                same = batch["a"][k] == batch["b"][k]
                i, j = links(x, y, axes.get(x.shape[1], np.eye(x.shape[1])), threshold)
                i, j = (i[i < j], j[i < j]) if same else (i, j)
                # One row per linked vector, with its links in these tiles and a vector it is joined to by them.
                j = j if same else j + len(node_a)
                every, copies = (node_a, copies_a) if same else (np.append(node_a, node_b), np.append(copies_a, copies_b))
                count = np.bincount(i, copies[j], len(every)) + np.bincount(j, copies[i], len(every))
                root = np.arange(len(every))
                while len(i):
                    new = root.copy()
                    np.minimum.at(new, i, root[j])
                    np.minimum.at(new, j, root[i])
                    new = new[new]
                    if (new == root).all():
                        break
                    root = new
                hit = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([pa.array(every[hit]), pa.array(every[root[hit]]), pa.array(count[hit].astype(np.int64))], ["a", "b", "n"])

    found = pairs.mapInArrow(compare, "a long, b long, n long").checkpoint()
    groups = connected_components(found.select("a", "b")).toDF("node", "component")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    named = nodes.select("node", "copies", "least").join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = named.join(least, "component").select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("vec_id", "node").join(facts, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
