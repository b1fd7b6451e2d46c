"""Link vectors by cosine, comparing all of them without comparing all components.

Equal vectors are one.  The others are dealt into blocks, and each pair of blocks
is one task.  Vectors are turned so that their first components vary most; a task
multiplies only these first, adds the most that the remaining ones can contribute
(the product of their lengths), and goes on only with pairs that can still reach
the wanted cosine.  A task returns link counts and connections, never pairs.

Every vector meets every other one, so time grows with the square of the number
of different vectors; blocks are as large as a task's memory allows, which keeps
the copies of each vector that are sent around few.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.graph import components
from aerolog.llm.joins import join_uneven
from aerolog.llm.storage import stored

#: Bytes of vectors, as 32-bit numbers, in one block at most.
BLOCK_BYTES = 32_000_000
#: Vectors in a block before more blocks are made to keep all cores busy.
LEAST_BLOCK = 8_000
#: Vectors from which the order of components is worked out; it changes speed, never results.
SAMPLE = 4_000
#: Products worked out at once.
PRODUCTS = 4_000_000
#: More than any rounding of 32-bit products of unit vectors.
SLACK = 1e-4


def leading_axes(sample: np.ndarray) -> np.ndarray:
    """Directions (columns) in which unit vectors vary, most first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, whatever their size."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bounded(turned: np.ndarray, leading: int) -> np.ndarray:
    """The leading components and the length of the rest: products of these rows bound the cosine."""
    return np.hstack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1, keepdims=True)]).astype(np.float32)


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest known member of each row's group) after linking rows ``a`` and ``b``."""
    while True:
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return root
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]


def link_block(x: np.ndarray, y: np.ndarray | None, least: float, axes: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(links, root) of the rows of ``x`` and then ``y`` among pairs across, or within ``x`` alone.

    ``copies`` weighs the rows as link partners.  ``root`` is the first row that
    each is connected to.
    """
    alone = y is None
    y = x if alone else y
    at = 0 if alone else len(x)
    links, root = np.zeros(len(copies), np.int64), np.arange(len(copies))
    width = x.shape[1]
    stages = sorted({max(1, width // 4), max(1, width // 2)})
    bounded = [(_bounded(x @ axes, k), _bounded(y @ axes, k)) for k in stages]
    strip = max(1, PRODUCTS // len(y))
    for top in range(0, len(x), strip):
        rows = slice(top, top + strip)
        # Within one block only later rows are new partners.
        left = top if alone else 0
        i, j = np.nonzero(bounded[0][0][rows] @ bounded[0][1][left:].T >= least - SLACK)
        i, j = i + top, j + left
        for ahead, behind in bounded[1:]:
            if len(i) * 16 < strip * len(y):
                on = np.einsum("ij,ij->i", ahead[i], behind[j]) >= least - SLACK
                i, j = i[on], j[on]
        if len(i) * 64 < strip * len(y):
            near = np.einsum("ij,ij->i", x[i], y[j]) >= least
            i, j = i[near], j[near]
        else:
            i, j = np.nonzero(x[rows] @ y[left:].T >= least)
            i, j = i + top, j + left
        if alone:
            later = j > i
            i, j = i[later], j[later]
        j = j + at
        links += np.bincount(i, copies[j], len(links)).astype(np.int64) + np.bincount(j, copies[i], len(links)).astype(np.int64)
        root = _connect(root, i, j)
    return links, root


def link_similar_vectors(vectors: DataFrame, least: float = 0.9, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: its ``id``, ``n_links`` and ``component_id``.

    Two rows are linked when the cosine of their vectors is at least ``least``.
    ``n_links`` counts the other rows linked directly, copies included;
    ``component_id`` is the smallest id reachable over links, itself included.
    Vectors that are null, empty or zero, or hold null or non-finite components,
    are linked with nothing, nor are vectors of different lengths.  Rows may share
    an id; a null id counts as a row, and is a component's id only where no row
    of it has another.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    x = F.col(f"`{vector}`")
    number = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(number & F.exists(x, lambda v: v != 0), F.lit(False))
    # Two hashes name a vector; a clash of both would take far more vectors than can be stored.
    name = [F.when(usable, F.xxhash64(F.lit(salt), x)).alias(n) for salt, n in ((1, "name_a"), (2, "name_b"))]
    named = vectors.select(F.col(f"`{id}`").alias("id"), *name, x.alias("vector"))
    found = named.where("name_a is not null").groupBy("name_a", "name_b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
    different = stored(found.withColumn("node", F.monotonically_increasing_id()), "different-vectors")

    cores = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = {r["width"]: r["n"] for r in different.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).collect()}
    axes, blocks = {}, {}
    for width, n in sizes.items():
        blocks[width] = max(1, math.ceil(4 * width * n / BLOCK_BYTES), min(math.ceil(math.sqrt(2 * cores)), n // LEAST_BLOCK))
        if blocks[width] > 1:
            of_width = different.where(F.size("vector") == width).select("vector")
            sample = of_width.sample(min(1.0, SAMPLE / n), seed=1).limit(2 * SAMPLE).collect()
            axes[width] = leading_axes(unit_vectors(np.array([r[0] for r in sample], float))) if sample else np.eye(width)
    sent = spark.sparkContext.broadcast(axes)

    per_width = F.create_map(*[F.lit(v) for pair in blocks.items() for v in pair]) if blocks else F.lit(None).cast("map<int,int>")
    dealt = different.withColumn("width", F.size("vector")).withColumn("of", per_width[F.col("width")])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("of")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("of") - 1)).alias("other")
    sides = dealt.select("node", "copies", "vector", "width", "block", other)
    tasks = sides.select("node", "copies", "vector", "width", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        width, low, high = table["width"][0].as_py(), table["low"][0].as_py(), table["high"][0].as_py()
        table = table.select(["node", "copies", "block", "vector"]).sort_by([("block", "ascending"), ("node", "ascending")])
        vectors = unit_vectors(table["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, width))
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        first = int((table["block"].to_numpy() == low).sum())
        if low != high and not 0 < first < len(node):
            return pa.table({"node": node[:0], "links": copies[:0], "root": node[:0]})
        links, root = link_block(vectors[:first], None if low == high else vectors[first:], least, sent.value.get(width, np.eye(width)), copies)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "root": node[root[linked]]})

    links = stored(tasks.groupBy("width", "low", "high").applyInArrow(compare, "node long, links long, root long"), "vector-links")
    groups = components(links.where("node <> root").select(F.col("root").alias("a"), F.col("node").alias("b")))
    direct = links.groupBy("node").agg(F.sum("links").alias("links"))
    told = different.select("name_a", "name_b", "node", "first", "copies").join(direct, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    told = stored(told, "vector-groups")
    least_id = told.groupBy("component").agg(F.min("first").alias("component_id"))
    told = told.join(least_id, "component").select("name_a", "name_b", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = join_uneven(named.drop("vector"), told, ["name_a", "name_b"], "copies", told.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0])
    others = named.where("name_a is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", "n_links", F.coalesce("component_id", "id").alias("component_id")).unionByName(others).withColumnRenamed("id", id)
