"""Near-duplicate vectors by tiled comparison along principal components.

Vectors are turned so that their leading components hold most of their length.
A tile (two blocks of rows) first multiplies those components alone; what the
others can add is at most the product of the two remaining lengths, which rules
out nearly all pairs.  Pairs still open take more components, and those left at
the end are decided by their cosine on the original vectors.

Rows are blocked by a tree of cuts along the leading components.  Two blocks
whose boxes lie further apart than linked vectors can be are never compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import map_batches, staged
from vitrina.llm.graph import components

# Rounding of a product of unit vectors stays far below this.
EPSILON = 1e-9
MOST_CELLS = 1024


def unit_rows(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of length one as a matrix, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), dims))
    rows[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of large components would overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(rows: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, the direction of most spread first."""
    values, axes = np.linalg.eigh(rows.T @ rows / max(len(rows), 1))
    return axes[:, np.argsort(-values)]


class Cells:
    """A tree of cuts at medians, one component after the other."""

    def __init__(self, turned: np.ndarray, depth: int):
        self.depth, self.cuts = depth, np.zeros(1 << depth)  # node n has the children 2n and 2n + 1
        dims = turned.shape[1]
        self.low = np.full((1 << depth, dims), -np.inf)
        self.high = np.full((1 << depth, dims), np.inf)
        self._grow(turned, 1, 0, np.full(dims, -np.inf), np.full(dims, np.inf))

    def _grow(self, rows: np.ndarray, node: int, level: int, low: np.ndarray, high: np.ndarray) -> None:
        if level == self.depth:
            self.low[node - (1 << level)], self.high[node - (1 << level)] = low, high
            return
        axis = level % len(low)
        cut = self.cuts[node] = np.median(rows[:, axis]) if len(rows) else 0.0
        below, above = high.copy(), low.copy()
        below[axis], above[axis] = min(high[axis], cut), max(low[axis], cut)
        self._grow(rows[rows[:, axis] < cut], 2 * node, level + 1, low, below)
        self._grow(rows[rows[:, axis] >= cut], 2 * node + 1, level + 1, above, high)

    def of(self, turned: np.ndarray) -> np.ndarray:
        node = np.ones(len(turned), np.int64)
        for level in range(self.depth):
            node = 2 * node + (turned[:, level % turned.shape[1]] >= self.cuts[node])
        return node - (1 << self.depth)

    def close(self, distance: float) -> list[tuple[int, int]]:
        """Pairs of cells (each with itself too) that may hold points this close."""
        found = []
        for cell in range(len(self.low)):
            gap = np.maximum(0, np.maximum(self.low[cell:] - self.high[cell], self.low[cell] - self.high[cell:]))
            found += [(cell, cell + int(other)) for other in np.flatnonzero((gap ** 2).sum(axis=1) <= distance ** 2)]
        return found


def bounded(turned: np.ndarray, leading: int) -> np.ndarray:
    """The leading components, then the length of all later ones.

    The product of two such rows is at least that of the whole vectors.
    """
    return np.hstack([turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1, keepdims=True))])


def enough_components(turned: np.ndarray, cosine: float, open_share: float = 0.002) -> int:
    """How many leading components rule out nearly all pairs of a sample."""
    leading, rows = 8, turned[:2000]
    while leading < turned.shape[1]:
        known = bounded(rows, leading)
        if (known @ known.T >= cosine).sum() - len(rows) <= open_share * len(rows) ** 2:
            return leading
        leading *= 2
    return turned.shape[1]


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float, leading: int):
    """Row numbers of all pairs with at least this cosine, some rows of ``a`` at a time."""
    turned, steps = (a @ axes, b @ axes), [leading]
    while 2 * steps[-1] < a.shape[1]:
        steps.append(2 * steps[-1])
    (lead_a, lead_b), *later = [[bounded(t, step) for t in turned] for step in steps]
    lead_a, lead_b = lead_a.astype(np.float32), lead_b.T.astype(np.float32)  # decides nothing close
    chunk = max(1, (1 << 22) // max(len(b), 1))
    for start in range(0, len(a), chunk):
        i, j = np.divmod(np.flatnonzero(lead_a[start:start + chunk] @ lead_b >= cosine - 1e-4), len(b))
        i += start
        for more_a, more_b in later:
            still = _products(more_a, more_b, i, j) >= cosine - EPSILON
            i, j = i[still], j[still]
        linked = _products(a, b, i, j) >= cosine
        yield i[linked], j[linked]


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    parts = [(a[i[s:s + 65_536]] * b[j[s:s + 65_536]]).sum(axis=1) for s in range(0, len(i), 65_536)]
    return np.concatenate(parts) if parts else np.zeros(0)


def join_groups(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of linked rows; a group is named by its first row."""
    while True:
        a, b = group[i], group[j]
        if (a == b).all():
            return group
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group != group[group]).any():
            group = group[group]


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                 block_rows: int = 8192, sample_rows: int = 20_000) -> DataFrame:
    """Groups of vectors that are linked by a cosine of at least ``cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest identifier that links lead to) and kept (whether that is the row's
    own), one row for every row.  Vectors that are null, empty, zero or hold a
    null or non-finite component are linked with nothing and kept, as are rows
    with a null identifier.  Shorter vectors count as filled up with zeros.
    Repeated rows are rows of their own and link with each other.  Other columns
    are ignored.

    The axes and cuts come from about ``sample_rows`` different vectors drawn by
    hash; they decide how much is compared, never what is found.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(usable, vector).alias("vector")).withColumns(
        {"digest": F.xxhash64("vector"), "check": F.hash("vector")})
    # Equal vectors are one node, however many there are.
    nodes = staged(rows.filter(F.col("vector").isNotNull()).groupBy("digest", "check").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors")
    n_nodes, dims = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n_nodes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    share = F.pmod(F.xxhash64(F.lit("sample"), "digest"), F.lit(1_000_000)) < math.ceil(1e6 * sample_rows / n_nodes)
    sample = unit_rows(nodes.filter(share).select("vector").toArrow().column("vector"), dims)
    axes = principal_axes(sample)
    depth = min(int(math.log2(MOST_CELLS)), math.ceil(math.log2(max(1, n_nodes / block_rows))))
    cells = Cells((sample @ axes)[:, :8], depth)
    leading = enough_components(sample @ axes, cosine)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                own = cells.of((unit_rows(batch.column("vector"), dims) @ axes)[:, :8])
                yield batch.append_column("cell", pa.array(own))

    placed = staged(map_batches(nodes.select("node", "copies", "vector"), place,
                                f"node {nodes.schema['node'].dataType.simpleString()}, copies long, "
                                "vector array<double>, cell long"), "placed-vectors")
    # Cells with more rows than a block are cut further by a hash.
    spark = vectors.sparkSession
    blocks = {r.cell: math.ceil(r["count"] / block_rows) for r in placed.groupBy("cell").count().collect()}
    pairs = [(a, b, blocks[a], blocks[b]) for a, b in cells.close(math.sqrt(max(0.0, 2 - 2 * cosine)) + EPSILON)
             if a in blocks and b in blocks]
    tiles = (spark.createDataFrame(pairs, "cell_a long, cell_b long, blocks_a long, blocks_b long")
             .withColumn("block_a", F.explode(F.expr("sequence(0L, blocks_a - 1)")))
             .withColumn("block_b", F.explode(F.expr("sequence(0L, blocks_b - 1)")))
             .filter("cell_a < cell_b or block_a <= block_b")
             .withColumn("tile", F.struct("cell_a", "block_a", "cell_b", "block_b")))
    alone = (F.col("cell_a") == F.col("cell_b")) & (F.col("block_a") == F.col("block_b"))
    sides = tiles.select("tile", F.explode(F.when(alone, F.array(F.struct(
        F.col("cell_a").alias("cell"), F.col("block_a").alias("block"), F.lit(True).alias("first")))).otherwise(F.array(
            F.struct(F.col("cell_a").alias("cell"), F.col("block_a").alias("block"), F.lit(True).alias("first")),
            F.struct(F.col("cell_b").alias("cell"), F.col("block_b").alias("block"), F.lit(False).alias("first"))))
    ).alias("side")).select("tile", "side.*")
    cut = spark.createDataFrame(list(blocks.items()), "cell long, blocks long")
    dealt = (placed.join(F.broadcast(cut), "cell")  # at most MOST_CELLS rows
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).join(sides, ["cell", "block"])
             .select("tile", "first", "node", "copies", "vector"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "descending"), ("node", "ascending")])
        units, copies = unit_rows(table.column("vector"), dims), table.column("copies").to_numpy()
        split = int(np.count_nonzero(table.column("first").to_numpy()))
        alone = split == len(units)
        a, b, shift = (units, units, 0) if alone else (units[:split], units[split:], split)
        links, group = np.zeros(len(units), np.int64), np.arange(len(units))
        for i, j in close_pairs(a, b, axes, cosine, leading):
            j = j + shift
            if alone:
                once = i < j
                i, j = i[once], j[once]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            group = join_groups(group, i, j)
        found = np.flatnonzero(links)
        node = table.column("node")
        return pa.table({"node": node.take(pa.array(found)), "links": links[found],
                         "other": node.take(pa.array(group[found]))})

    node_type = nodes.schema["node"].dataType.simpleString()
    found = staged(dealt.groupBy("tile").applyInArrow(compare, f"node {node_type}, links long, other {node_type}"),
                   "vector-links")
    member = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (nodes.select("digest", "check", "node", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(member, "node", "left")
             .select("digest", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    known = F.col("vector").isNotNull()
    component = F.when(known, F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.join(named, ["digest", "check"], "left").select(
        "vec_id", F.when(known, F.col("n_links")).otherwise(0).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
