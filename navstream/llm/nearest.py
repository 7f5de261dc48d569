"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted to a bounded sample; every row is then indexed by the leaf it falls in.  A query visits leaves
best bin first: a priority queue holds the nodes seen so far by their distance, and the nearest is opened next.  How
many leaves to visit is calibrated: some queries are answered exactly over all rows, and visits are widened until these
queries find the wanted share of their true neighbours.

The largest inner product becomes the smallest distance by one more coordinate, sqrt(M^2 - |x|^2) with M the largest
norm.  Of equal vectors only the ones with the smallest ids can be among the nearest, so no more are searched.  The rows
and the queries of a part of the tree are split into blocks of bounded size, whatever share of them it holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navstream.llm.arrow import map_columns

FIT_VECTORS = 20_000
BRANCHES = 12
LEAF_VECTORS = 40
CALIBRATION_QUERIES = 200
WANTED_RECALL = 0.97
#: Leaves that lie together are searched together, about so many rows at a time: a query keeps its best rows of a region, not
#: of every leaf that it visits there.
REGION_ROWS = 8192
#: Rows and queries of a region that one task compares at a time, about.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2048
FOUND = "query_id bigint, vec_id bigint, score double"


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


class Tree:
    """Centroids of a hierarchical clustering; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray):
        self.centres, self.children, self.leaf, self.n_leaves = [sample.mean(axis=0)], [[]], [-1], 0
        pending = [(0, sample)]
        while pending:
            node, points = pending.pop()
            parts = self._split(points) if len(points) > LEAF_VECTORS else []
            if len(parts) < 2:
                self.leaf[node], self.n_leaves = self.n_leaves, self.n_leaves + 1
                continue
            for part in parts:
                self.children[node].append(len(self.centres))
                pending.append((len(self.centres), part))
                self.centres.append(part.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(points: np.ndarray) -> list[np.ndarray]:
        centres = np.unique(points[np.random.default_rng(0).permutation(len(points))[:BRANCHES]], axis=0)
        for _ in range(8):
            nearest = _distances(points, centres).argmin(axis=1)
            parts = [points[nearest == k] for k in range(len(centres))]
            parts = [part for part in parts if len(part)]
            centres = np.array([part.mean(axis=0) for part in parts])
        return parts

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls in."""
        found, pending = np.empty(len(points), "i8"), [(0, np.arange(len(points)))]
        while pending:
            node, rows = pending.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
                continue
            nearest = _distances(points[rows], self.centres[self.children[node]]).argmin(axis=1)
            pending += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return found

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not children:
                found.append(self.leaf[node])
                continue
            for distance, child in zip(_distances(query[None], self.centres[children])[0].tolist(), children):
                heapq.heappush(queue, (distance, child))
        return found


def _vectors(table, name: str = "embedding") -> np.ndarray:
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[dict]:
    """The ``k`` rows with the largest inner product for each query, ties to the smaller id, never itself."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ rows.T
        for query_id, query, row in zip(query_ids[at : at + 256], queries[at : at + 256], scores):
            if len(row) > k + 1:
                near = np.flatnonzero(row >= np.partition(row, -k - 1)[-k - 1] - 1e-9)
            else:
                near = np.arange(len(row))
            near = near[ids[near] != query_id]
            exact = (rows[near] * query).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            yield {"query_id": np.full(len(best), query_id), "vec_id": ids[near][best], "score": exact[best]}


def _top(found: DataFrame, k: int) -> DataFrame:
    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product.  Vectors that are null, zero or hold a null or non-finite component take no part, nor do
    those of another length than most.  A query with fewer candidates gets them all.  Repeated rows count once, as
    queries and as candidates; of different queries with one id, one is answered.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    vectors = vectors.where(usable("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    size, largest = vectors.agg(F.mode(F.size("embedding")), F.max(norm)).first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = vectors.where(F.size("embedding") == size)

    def raised(points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, largest**2 - (points**2).sum(axis=1)))
        return np.concatenate([points, rest[:, None]], axis=1)

    share = FIT_VECTORS / max(1, vectors.count())
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)) + 1
    sample = vectors.where(drawn).select("embedding").limit(2 * FIT_VECTORS).toArrow()
    tree = vectors.sparkSession.sparkContext.broadcast(Tree(raised(_vectors(sample))))

    def index(batches) -> Iterator[dict]:
        for batch in batches:
            columns = {name: batch.column(name) for name in ("vec_id", "embedding", "is_query")}
            yield columns | {"leaf": tree.value.leaves_of(raised(_vectors(batch)))}

    ddl = "vec_id bigint, embedding array<double>, is_query boolean, leaf bigint"
    indexed = map_columns(vectors, ddl, index).checkpoint()
    queries = indexed.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
    queries = queries.dropDuplicates(["query_id"]).checkpoint()
    copies = Window.partitionBy("embedding").orderBy("vec_id")  # equal vectors tie, and the smallest ids win
    repeated = F.col("vec_id").eqNullSafe(F.lag("vec_id").over(copies)) & (F.row_number().over(copies) > 1)
    rows = indexed.withColumn("copy", F.dense_rank().over(copies)).withColumn("repeated", repeated)
    rows = rows.where(~F.col("repeated") & (F.col("copy") <= k + 1)).select("vec_id", "embedding", "leaf")
    rows = rows.checkpoint()
    most = _calibrated_visits(queries, rows, tree, k)

    # leaves are numbered in the order of the tree, so those of a region lie together
    sizes = np.zeros(tree.value.n_leaves, "i8")
    for leaf, n in rows.groupBy("leaf").count().collect():  # one row per leaf, of which there are fewer than FIT_VECTORS
        sizes[leaf] = n
    region_of = (np.cumsum(sizes) - sizes) // REGION_ROWS

    def visit(batches) -> Iterator[dict]:
        for batch in batches:
            points = np.pad(_vectors(batch), ((0, 0), (0, 1)))
            yield {
                "query_id": batch.column("query_id"),
                "embedding": batch.column("embedding"),
                "regions": [np.unique(region_of[tree.value.visits(point, most)]) for point in points],
            }

    visited = map_columns(queries, "query_id bigint, embedding array<double>, regions array<bigint>", visit)
    visited = visited.select("query_id", "embedding", F.explode("regions").alias("region")).checkpoint()
    regions = vectors.sparkSession.createDataFrame(list(enumerate(region_of.tolist())), "leaf bigint, region bigint")
    rows = rows.join(F.broadcast(regions), "leaf")
    blocks = rows.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
    blocks = blocks.join(visited.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "region")
    blocks = F.broadcast(blocks)  # no more than there are leaves

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64(key), F.col(own)).alias(own)
        every_other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other)
        return side.join(blocks, "region").select(key, "embedding", "region", own_block, every_other)

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        parts = [{"query_id": np.zeros(0, "i8"), "vec_id": np.zeros(0, "i8"), "score": np.zeros(0)}]
        if len(queries) and len(rows):
            ids = (queries.column("query_id").to_numpy(), rows.column("vec_id").to_numpy())
            parts += _best(_vectors(queries), ids[0], _vectors(rows), ids[1], k)
        return pa.table({name: np.concatenate([part[name] for part in parts]) for name in parts[0]})

    keys = ["region", "row_blocks", "query_blocks"]
    by_query = dealt(visited, "query_id", "query_blocks", "row_blocks").groupBy(*keys)
    by_row = dealt(rows, "vec_id", "row_blocks", "query_blocks").groupBy(*keys)
    found = by_query.cogroup(by_row).applyInArrow(compare, FOUND)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(queries: DataFrame, rows: DataFrame, tree, k: int) -> int:
    """Leaves to visit so that a sample of queries finds ``WANTED_RECALL`` of its true neighbours."""
    sample = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(CALIBRATION_QUERIES).toArrow()
    if not len(sample):
        return 1
    points, ids = _vectors(sample), sample.column("query_id").to_numpy()

    def exact(batches) -> Iterator[dict]:
        for batch in batches:
            leaves = dict(zip(batch.column("vec_id").to_pylist(), batch.column("leaf").to_pylist()))
            for found in _best(points, ids, _vectors(batch), batch.column("vec_id").to_numpy(), k):
                yield found | {"leaf": [leaves[x] for x in found["vec_id"].tolist()]}

    true = _top(map_columns(rows, FOUND + ", leaf bigint", exact), k).select("query_id", "leaf").collect()
    order = {x: {leaf: i for i, leaf in enumerate(tree.value.visits(point, tree.value.n_leaves))} for x, point in zip(ids.tolist(), np.pad(points, ((0, 0), (0, 1))))}
    needed = sorted(order[r.query_id][r.leaf] + 1 for r in true)
    return needed[min(len(needed) - 1, int(WANTED_RECALL * len(needed)))] if needed else 1
