"""Exact top-k search by inner product as a Voronoi join.

All vectors are grouped by their nearest pivot. How far a group reaches from its pivot bounds the
scores that a query can find there; the members closest to the pivots give scores that it finds for
sure. A query goes only to the groups whose bound is not below its k-th sure score, and each group
is solved on its own, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktab.llm.batches import stored

PIVOTS = 64
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
SLACK = 1e-9
EXACT = float(1 << 53)


def _matrix(column, size: int) -> np.ndarray:
    data = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(data.to_pylist()), np.float64).reshape(-1, size)


def _assigned(size: int, pivots: np.ndarray):
    """Give every vector its nearest pivot and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (pivots ** 2).sum(axis=1)
        for batch in batches:
            x = np.zeros((batch.num_rows, size))
            values = batch.column("v")
            counts = np.diff(values.offsets.to_numpy())
            flat = values.flatten().to_numpy(zero_copy_only=False)
            x[np.arange(size) < counts[:, None]] = flat
            near = (squares - 2 * x @ pivots.T).argmin(axis=1)
            far = np.sqrt(((x - pivots[near]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("is_query"), pa.array(near, pa.int32()),
                 pa.array(far), pa.array([row.tobytes() for row in x], pa.binary())],
                ["vec_id", "is_query", "cell", "far", "v"])
    return run


def _visits(size: int, pivots: np.ndarray, reach: np.ndarray, close: np.ndarray, k: int):
    """List for every query the cells that may hold one of its k best."""
    held, there = np.isfinite(reach), np.isfinite(close)
    reach, close = np.where(held, reach, 0), np.where(there, close, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            q = _matrix(batch.column("v"), size)
            toward, length = q @ pivots.T, np.linalg.norm(q, axis=1)[:, None]
            sure = np.where(there, toward[:, :, None] - length[:, :, None] * close,
                            -np.inf).reshape(len(q), -1)
            # one more than k, as the query itself may be among them
            least = np.sort(sure, axis=1)[:, -(k + 1)] if sure.shape[1] > k else \
                np.full(len(q), -np.inf)
            most = toward + length * reach
            slack = SLACK * (np.abs(toward).max(axis=1) + length[:, 0] * np.abs(pivots).max() + 1)
            row, cell = np.nonzero(held & (most >= (least - slack)[:, None]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(cell, pa.int32()),
                 batch.column("v").take(pa.array(row))], ["query_id", "cell", "q"])
    return run


def _solve(size: int, k: int):
    """The k best of one block of vectors for one block of queries; ties go to smaller ids."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not (queries.num_rows and vectors.num_rows):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        vectors = vectors.sort_by("vec_id")
        q, x = _matrix(queries["q"], size), _matrix(vectors["v"], size)
        ids, own = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * size < EXACT:
            scores = (q @ x.T).astype(np.int64)
        else:
            scores = q.astype(np.int64) @ x.astype(np.int64).T
        none = np.iinfo(np.int64).min
        first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
        if len(first) < len(ids):
            scores, ids = np.maximum.reduceat(scores, first, axis=1), ids[first]
        scores[own[:, None] == ids] = none
        found = []
        for _ in range(min(k, len(ids))):
            at = scores.argmax(axis=1)         # the first among equals has the smallest id
            best = scores[np.arange(len(own)), at]
            there = best > none
            found.append((own[there], ids[at[there]], best[there]))
            scores[np.arange(len(own)), at] = none
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                    pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of every query row.

    ``vectors(vec_id, embedding)`` are all candidates, those where ``is_query`` holds also the
    queries. A score is the inner product of the vectors with each component x taken as
    floor(scale * x); ties go to the smaller vec_id, and a query is no partner of itself. Rows
    whose id or vector is null, or whose vector has a null or non-finite component, take no part; a
    shorter vector counts as followed by zeros; repeated rows count once, and a partner with several
    vectors counts with the best.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.coalesce(is_query, F.lit(False)).alias("is_query"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)
                                .cast("double")).alias("v")))
    size = rows.agg(F.max(F.size("v"))).first()[0]
    if not size:
        size = 1
    drawn = rows.select("v", F.xxhash64("vec_id").alias("draw")).orderBy("draw").limit(pivots)
    points = np.zeros((pivots, size))
    for i, row in enumerate(drawn.collect()):
        points[i, :len(row["v"])] = row["v"]
    points = np.unique(points, axis=0)

    cells = stored(rows.mapInArrow(_assigned(size, points), "vec_id long, is_query boolean, "
                                   "cell int, far double, v binary"), "vector-cells")
    counts = cells.groupBy("cell").agg(F.max("far").alias("reach"), F.count("*").alias("n")).collect()
    reach, close = np.full(len(points), -np.inf), np.full((len(points), k + 1), np.inf)
    for row in counts:
        reach[row["cell"]] = row["reach"]
    nearest = Window.partitionBy("cell").orderBy("far", "vec_id")
    members = cells.groupBy("cell", "vec_id").agg(F.min("far").alias("far"))
    seen = set()        # an id in several cells gives one sure score
    for row in (members.withColumn("place", F.row_number().over(nearest))
                .where(f"place <= {k + 1}").collect()):
        if row["vec_id"] not in seen:
            seen.add(row["vec_id"])
            close[row["cell"], row["place"] - 1] = row["far"]

    visits = stored(cells.where("is_query").select("vec_id", "v").dropDuplicates(["vec_id"])
                    .mapInArrow(_visits(size, points, reach, close, k),
                                "query_id long, cell int, q binary"), "query-cells")
    asked = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("asks"))
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"))
    plan = F.broadcast(asked.join(blocks, "cell"))      # one row per pivot
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda key, n: F.pmod(F.xxhash64(key, F.lit(5)), F.col(n)).cast("int")
    left = visits.join(plan, "cell").withColumn("ask", block("query_id", "asks")).withColumn(
        "part", each("parts")).select("cell", "ask", "part", "query_id", "q")
    right = cells.join(plan, "cell").withColumn("part", block("vec_id", "parts")).withColumn(
        "ask", each("asks")).select("cell", "ask", "part", "vec_id", "v")
    keys = ["cell", "ask", "part"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(_solve(size, k), "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))
