"""Hard negatives for contrastive training: close rows of another label.

Candidates are searched through cover trees.  A component added to each candidate
gives all of them the same length, so the inner product with an anchor depends
on their angle alone.  A tree node knows the widest angle between its centre and
its rows, which bounds every inner product below it.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmask.llm.common import stored

# Rows of one tree, and anchors that search it in one task.
BLOCK_ROWS = 8192
# Nodes of this many rows or fewer are not divided.
LEAF_ROWS = 256
# The covering angle of each level, as a share of the one above.
SHRINK = 0.6
# Squared lengths below this keep every inner product inside a long.
_LONGEST = 2.0**62
# What rounding may change in a cosine.
_SLACK = 1e-5


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width``, filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_type(longest: float, other: float) -> type:
    """The fastest number type whose inner products of such lengths have no rounding."""
    bound = longest * other
    return np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64


class CoverTree:
    """Rows below nodes of ever smaller covering angles.

    A node's rows are divided among centres so that each lies within the next
    level's angle of its centre.  Where that takes very many centres, the rows
    don't cluster at this angle and the node stays a leaf.
    """

    def __init__(self, rows: np.ndarray):
        lengths = np.sqrt((rows.astype(float) ** 2).sum(1))
        self.radius = max(float(lengths.max(initial=0)), 1.0)
        lift = np.sqrt(np.maximum(self.radius**2 - lengths**2, 0))
        exact = np.c_[rows, lift] / self.radius
        self.points = exact.astype(np.float32)
        self.centers, self.angles, self.children, self.members = [], [], [], []
        root = self._node(np.arange(len(rows)))
        open_, level = [root], self.angles[root] * SHRINK
        while open_:
            open_ = [child for node in open_ for child in self._divide(node, level)]
            level *= SHRINK
        self.centers, self.angles = exact[self.centers], np.array(self.angles)

    def _node(self, members: np.ndarray) -> int:
        """A new leaf whose centre is its first row."""
        cosines = self.points[members] @ self.points[members[0]]
        self.centers.append(members[0])
        self.angles.append(float(np.arccos(np.clip(cosines.min() - _SLACK, -1, 1))))
        self.children.append(None)
        self.members.append(members)
        return len(self.members) - 1

    def _divide(self, node: int, level: float) -> list[int]:
        members = self.members[node]
        if len(members) <= LEAF_ROWS or self.angles[node] < 0.01:
            return []
        if self.angles[node] <= level:
            return [node]
        groups, left, points = [], members, self.points[members]
        while len(left):
            if len(groups) > 2 * len(members) ** 0.5:
                return []
            near = points @ points[0] >= np.cos(level)
            near[0] = True
            groups.append(left[near])
            left, points = left[~near], points[~near]
        nodes = [self._node(g) for g in groups]
        self.children[node], self.members[node] = np.array(nodes), None
        return nodes

    def bounds(self, nodes: np.ndarray, query: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that rows below ``nodes`` can have."""
        if length == 0:
            return np.zeros(len(nodes)), np.zeros(len(nodes))
        at = np.arccos(np.clip(self.centers[nodes, :-1] @ (query / length), -1, 1))
        low = np.cos(np.minimum(at + self.angles[nodes], np.pi)) - _SLACK
        high = np.cos(np.maximum(at - self.angles[nodes], 0)) + _SLACK
        return low * length * self.radius, high * length * self.radius


def first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores, ties by smaller id."""
    if len(scores) > 8 * most:
        rest = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
        return rest[np.lexsort((ids[rest], -scores[rest]))[:most]]
    return np.lexsort((ids, -scores))[:most]


class Search:
    """The rows of one tree, searched for the best scores inside given windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, longest_query: float):
        self.tree = CoverTree(rows)
        self.kind = exact_type(self.tree.radius, longest_query)
        self.ids, self.labels = ids, labels
        self.leaves = {i: rows[m].astype(self.kind) for i, m in enumerate(self.tree.members) if m is not None}

    def best(self, query: np.ndarray, query_id: int, label: int, same: bool, most: int,
             low: np.ndarray, high: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``: scores and ids of the first ``most`` rows in it.

        ``same`` says whether rows must have the query's label or another one.
        """
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in low]
        # What a row must reach to change a window's result.
        needed, number = low.copy(), query.astype(self.kind)
        # Nodes by the greatest score that they may hold, negated, and the least one.
        heap = [(-np.inf, -np.inf, 0)]
        while heap:
            top, least, node = heappop(heap)
            if not np.any((-top >= needed) & (least <= high)):
                continue
            children = self.tree.children[node]
            if children is not None:
                least, top = self.tree.bounds(children, query, length)
                for a, b, child in zip(top.tolist(), least.tolist(), children.tolist(), strict=True):
                    heappush(heap, (-a, b, child))
                continue
            members = self.tree.members[node]
            scores = (self.leaves[node] @ number).astype(np.int64)
            fits = ((self.labels[members] == label) == same) & (self.ids[members] != query_id) & (scores >= needed.min())
            ids, scores = self.ids[members[fits]], scores[fits]
            for i, (old, old_ids) in enumerate(found):
                inside = (scores >= needed[i]) & (scores <= high[i])
                new, new_ids = np.r_[old, scores[inside]], np.r_[old_ids, ids[inside]]
                kept = first(new, new_ids, most)
                found[i] = new[kept], new_ids[kept]
                if len(kept) == most:
                    needed[i] = max(needed[i], new[kept[-1]])
        return found


def _search(same: bool, most: int):
    names = ["query_id", "window", "id", "score"]

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)] for _ in names]
        if len(rows) and len(queries):
            width = max(np.diff(x.offsets.to_numpy()).max(initial=0) for t in (rows, queries) for x in t.column("vector").chunks)
            vectors = matrix(queries.column("vector"), width)
            longest = float(np.sqrt((vectors.astype(float) ** 2).sum(1).max()))
            search = Search(rows.column("id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"), width), longest)
            parts = zip(vectors, *[queries.column(c).to_pylist() for c in ("id", "label", "windows")], strict=True)
            for vector, query_id, label, windows in parts:
                low, high = (np.array([w[k] for w in windows], np.int64) for k in ("low", "high"))
                for window, (scores, ids) in zip(windows, search.best(vector, query_id, label, same, most, low, high), strict=True):
                    filled = np.full(len(ids), query_id), np.full(len(ids), window["key"]), ids, scores
                    for column, values in zip(out, filled, strict=True):
                        column.append(values)
        return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in out], names)

    return run


def _best(rows: DataFrame, queries: DataFrame, n_rows: int, same: bool, most: int) -> DataFrame:
    """The first ``most`` rows in each window of each query: ``query_id``, ``window``, ``id``, ``score``, ``rank``.

    Blocks of rows meet blocks of queries, each pair in one task of bounded size.
    """
    blocks = n_rows // BLOCK_ROWS + 1
    parts = queries.count() // BLOCK_ROWS + 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", spread(blocks)).withColumn("part", every(parts))
    queries = queries.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "windows")])
    queries = queries.withColumn("part", spread(parts)).withColumn("block", every(blocks))
    found = rows.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(
        _search(same, most), "query_id long, window long, id long, score long")
    order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def scaled(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of whole numbers for the rows that can take part, one for each id."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    rows = vectors.where(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows = rows.where(squares < _LONGEST).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.select("id", "row.label", "row.vector")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The closest rows of other labels for each anchor and each of its positives.

    Components are multiplied by ``scale`` and rounded down; a row's score is its
    inner product with the anchor.  An anchor's positives are the ``positives``
    best other rows of its label.  A negative has another label and a score from
    ``least_percent`` to ``most_percent`` of the positive's.  ``is_anchor`` is a
    condition on the id, named ``id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Equal scores go by smaller id.

    Rows without id, label or vector take no part, nor do those with a null or
    non-finite component or with scores beyond a long.  Of rows with the same id
    the first by label and vector counts.  A shorter vector counts as ending in zeros.
    Other columns are ignored.  An empty table gives an empty result.
    """
    rows = stored(scaled(vectors, scale, id_col, vector_col, label_col), "vectors")
    n_rows = rows.count()
    anchors = rows.where(is_anchor)
    window = "array<struct<key:long,low:long,high:long>>"
    everything = F.array(F.struct(F.lit(0), F.lit(-(2**62)), F.lit(2**62))).cast(window)
    near = _best(rows, anchors.withColumn("windows", everything), n_rows, True, positives)
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    low, high = F.ceil(share(least_percent)).cast("long"), F.floor(share(most_percent)).cast("long")
    near = stored(near.select("query_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                              low.alias("low"), high.alias("high")), "positives")
    windows = near.where("low <= high").groupBy(F.col("query_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "low", "high")).cast(window).alias("windows"))
    far = _best(rows, anchors.join(windows, "id"), n_rows, False, negatives)
    far = far.withColumnRenamed("window", "positive_id").join(near, ["query_id", "positive_id"])
    return far.select(F.col("query_id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
                      F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
