"""Approximate nearest neighbours by cosine, along shifted Hilbert curves.

Every vector is projected at random into a few dimensions and placed on a
Hilbert curve, several times with other projections and shifts.  A query is
compared with the vectors near it on each curve, and the windows of all curves
are merged and ranked by exact cosine.

How far the windows reach is calibrated: for a bounded sample of queries the
true neighbours are found by comparison with every vector, and the reach is
what finds nearly all of them.  Clustered vectors get short windows; vectors
without structure in any few dimensions get windows over much of the curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunlit.functions.positions import with_positions
from sunlit.session import new_work_dir

#: Curves, projected dimensions, and bits of each dimension.
CURVES, DIMENSIONS, DEPTH = 4, 4, 12
#: Consecutive vectors of a curve that are compared together, and queries that meet them at a time.
BLOCK, QUERIES_AT_ONCE = 2048, 4096
#: Queries of the calibration sample, and the share of their true neighbours that windows must reach.
SAMPLE, REACHED = 64, 0.97


def hilbert_keys(cells: np.ndarray, depth: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells (rows) with ``depth`` bits a dimension.

    From the highest bit down, each level undoes the turns of the levels above
    it; the Gray code of the turned cells is then read off bit by bit.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(depth - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(depth - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Positions of unit vectors on one curve."""
    random = np.random.default_rng(1000 + curve)
    axes = random.normal(size=(vectors.shape[1], DIMENSIONS))
    shift = random.uniform(0, 0.5, DIMENSIONS)
    spread = 1 / (1 + np.exp(-1.7 * vectors @ axes))  # about uniform from 0 to 1
    return hilbert_keys(((spread + shift) / 1.5 * (1 << DEPTH)).astype(np.int64), DEPTH)


def unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of the vectors for each query, by exact cosine, the smaller ids on ties."""
    order = np.argsort(ids, kind="stable")
    ids, score = ids[order], queries @ vectors[order].T
    k = min(k, len(ids))
    at = np.argpartition(-score, k - 1, axis=1)[:, :k]
    last = np.take_along_axis(score, at, axis=1).min(axis=1, keepdims=True)
    tied = (score >= last).sum(axis=1) > k  # more than k reach the last place
    at[tied] = np.argsort(-score[tied], axis=1, kind="stable")[:, :k]
    return pd.DataFrame({"query": np.repeat(query_ids, k), "found": ids[at].ravel(),
                         "score": np.take_along_axis(score, at, axis=1).ravel()})


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the most common length."""
    rows = table.select(F.col(id_col).cast("long").alias("id"),
                        F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes["n"] if sizes else 0))


def calibrate(places: DataFrame, nodes: DataFrame, searched: DataFrame, k: int) -> int:
    """The reach on the curves that finds the wanted share of a sample's true neighbours."""
    sample = searched.orderBy(F.xxhash64("node")).limit(SAMPLE).join(nodes, "node").toArrow().to_pandas()
    if sample.empty:
        return 0
    queries, names = unit(sample["vector"]), sample["node"].to_numpy()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield best(queries, names, unit(frame["vector"]), frame["node"].to_numpy(), k)

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    truth = (nodes.select("node", "vector").mapInPandas(compare, "query long, found long, score double")
             .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k))
    here = places.select("curve", F.col("node").alias("query"), F.col("position").alias("here"))
    there = places.select("curve", F.col("node").alias("found"), F.col("position").alias("there"))
    apart = (F.broadcast(truth).join(here, "query").join(there, ["curve", "found"])
             .groupBy("query", "found").agg(F.min(F.abs(F.col("here") - F.col("there"))).alias("apart")).toArrow().to_pandas())
    return int(np.ceil(np.quantile(apart["apart"], REACHED)))


def nearest_neighbours(table: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row: query_id, rank from 1, vec_id, cosine score.

    ``is_query`` is a condition on the column ``id``.  Equal vectors are
    searched once and all their rows count as neighbours; ties go to the
    smaller id, and rows that repeat an id and vector count once.  Rows without an id, and vectors that are null, zero, not
    finite or of an odd length, take no part.  Other columns are ignored.
    """
    spark, folder = table.sparkSession, new_work_dir(table.sparkSession, "neighbours")
    rows = usable_vectors(table, id_col, vector_col)
    rows = rows.withColumn("same", F.struct(F.xxhash64("vector"), F.hash("vector")))
    groups = rows.groupBy("same").agg(F.min("id").alias("node"), F.first("vector").alias("vector"))
    groups.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    smallest = Window.partitionBy("same").orderBy("id")
    members = (rows.select("same", "id").withColumn("n", F.dense_rank().over(smallest)).where(F.col("n") <= k + 1)
               .distinct().join(nodes.select("same", "node"), "same").select("node", F.col("id").alias("vec_id")))
    asked = (rows.where(is_query).select("same", F.col("id").alias("query_id")).distinct()
             .join(nodes.select("same", "node"), "same").select("node", "query_id"))
    searched = asked.select("node").distinct()

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors = unit(frame["vector"])
                for curve in range(CURVES):
                    yield pd.DataFrame({"curve": curve, "key": curve_keys(vectors, curve), "node": frame["node"]})

    keys = nodes.select("node", "vector").mapInPandas(place, "curve int, key long, node long")
    numbered, _ = with_positions(keys, ["curve", "key", "node"])
    numbered.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    n_nodes, n_searched = nodes.count(), searched.count()
    reach = max(calibrate(places, nodes, searched, k + 1), BLOCK // 2)

    # Positions run on from curve to curve, so blocks are numbered within each.
    spots = (places.withColumn("position", F.col("position") - F.col("curve") * F.lit(n_nodes))
             .join(nodes.select("node", "vector"), "node"))
    shares = 1 + int(n_searched * min(1.0, 2 * reach / max(1, n_nodes)) // QUERIES_AT_ONCE)
    last = max(0, n_nodes - 1)
    block = lambda position: F.floor(position / BLOCK).cast("int")
    queries = spots.join(searched, "node").select(
        "curve", F.explode(F.sequence(block(F.greatest(F.col("position") - reach, F.lit(0))),
                                      block(F.least(F.col("position") + reach, F.lit(last))))).alias("block"),
        F.pmod(F.xxhash64("node"), F.lit(shares)).cast("int").alias("share"), "node", "vector", F.lit(True).alias("asks"))
    around = spots.select("curve", block(F.col("position")).alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "node", "vector",
                          F.lit(False).alias("asks"))

    def compare_block(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query": [], "found": [], "score": []})
        vectors, names = unit(frame["vector"]), frame["node"].to_numpy()
        return best(vectors[asks], names[asks], vectors[~asks], names[~asks], k + 1)

    found = (queries.unionByName(around).groupBy("curve", "block", "share")
             .applyInPandas(compare_block, "query long, found long, score double")
             .groupBy("query", "found").agg(F.max("score").alias("score")))
    by_node = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    found = found.withColumn("n", F.row_number().over(by_node)).where(F.col("n") <= k + 1)
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.join(members, F.col("found") == F.col("node")).select("query", "vec_id", "score")
            .join(asked, F.col("query") == F.col("node")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every fiftieth vector among the whole ``embeddings`` table."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 50 == 0)
