"""Document quality by histogram gradient-boosted trees over statistics of the text.

Every statistic is cut into at most ``BINS`` bins.  A tree grows level by
level: histograms of the loss's slopes and curvatures per node, statistic and
bin give the best cut of each node.  The finished trees are flat arrays, node
``i`` with its children at ``2i + 1`` and ``2i + 2``, so that a whole batch of
texts goes down all trees together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.llm.language import fold

#: The trees are fitted on the statistics of so many labelled documents at most, drawn by a hash of the id.
TRAINING_ROWS = 20_000
#: Trees, their depth, the share of each tree's answer that counts, and bins of a statistic.
TREES, DEPTH, RATE, BINS = 60, 4, 0.15, 64
#: Curvature added to every node, and the least curvature on either side of a cut.
PENALTY, LEAST = 1.0, 1.0

#: Kinds of bytes whose shares of the text are statistics.
KINDS = {
    "lower-case letters": b"abcdefghijklmnopqrstuvwxyz",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "sentence marks": b".,;:?'\"-()",
    "other marks": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "white space": b" \t\r\n\v\f",
    "line ends": b"\n",
}
KIND_OF_BYTE = np.array([[b in kind for b in range(256)] for kind in KINDS.values()], float)

STATISTICS = [*(f"share of {kind}" for kind in KINDS), "byte entropy", "log bytes", "log words", "mean word length",
              "log longest word", "share of distinct words", "share of the most frequent word",
              "share of words that repeat the last", "share of words ending in a mark", "share of words in capitals",
              "share of distinct lines"]


def text_statistics(text: str | None) -> list[float]:
    """The statistics of a whole text, all zero without bytes."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = counts[counts > 0] / len(raw)
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n, distinct = max(1, len(words)), Counter(words)
    return [*(KIND_OF_BYTE @ counts / len(raw)).tolist(), float(-(shares * np.log2(shares)).sum()),
            math.log(len(raw)), math.log(n), sum(map(len, distinct.elements())) / n,
            math.log(1 + max(map(len, distinct), default=0)), len(distinct) / n, max(distinct.values(), default=0) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n,
            sum(map(bytes.isupper, words)) / n, len(set(lines)) / max(1, len(lines))]


@dataclass(frozen=True)
class Trees:
    #: Log odds of label 1 before any tree.
    start: float
    #: Per tree and inner node, the statistic that it asks for and the largest value that goes left.
    asks: np.ndarray
    most: np.ndarray
    #: Per tree and leaf, what it adds to the log odds.
    adds: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """How likely label 1 is for each row of statistics."""
        odds = np.full(len(values), self.start)
        if len(self.asks):
            trees, rows = np.arange(len(self.asks)), np.arange(len(values))[:, None]
            node = np.zeros((len(values), len(trees)), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (values[rows, self.asks[trees, node]] > self.most[trees, node])
            odds = odds + self.adds[trees, node - self.asks.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def best_cuts(slopes: np.ndarray, curves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For histograms by node, statistic and bin: the statistic and last left bin that lower each node's loss most.

    A node that no cut improves sends everything left.
    """
    left, bent = slopes.cumsum(axis=2), curves.cumsum(axis=2)
    total, whole = left[:, :, -1:], bent[:, :, -1:]
    gain = left**2 / (bent + PENALTY) + (total - left) ** 2 / (whole - bent + PENALTY) - total**2 / (whole + PENALTY)
    gain[(bent < LEAST) | (whole - bent < LEAST)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    statistic, last = np.divmod(best, slopes.shape[2])
    return statistic, np.where(flat[np.arange(len(flat)), best] > 1e-9, last, slopes.shape[2] - 1)


def fit_trees(values: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; without both labels, every text is as likely as the labels say."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    start, n_inner = math.log(rate / (1 - rate)), 2**DEPTH - 1
    asks, most, adds = [], [], []
    if 0 < labels.sum() < len(labels):
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) for column in values.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, values.T, strict=True)])
        # The last bin has no upper edge: a cut there sends everything left.
        uppers = np.array([np.append(e, np.full(BINS - len(e), np.inf)) for e in edges])
        odds, rows = np.full(len(labels), start), np.arange(len(labels))
        offsets = np.arange(len(binned))[:, None] * BINS
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-odds))
            slope, curve, node = labels - p, p * (1 - p), np.zeros(len(labels), np.int64)
            tree_asks, tree_most = np.zeros(n_inner, np.int64), np.full(n_inner, np.inf)
            for depth in range(DEPTH):
                n_nodes, first = 2**depth, 2**depth - 1
                cells = (((node - first) * len(binned) * BINS)[None] + offsets + binned).ravel()
                shape = n_nodes, len(binned), BINS
                histograms = [np.bincount(cells, np.tile(w, len(binned)), math.prod(shape)).reshape(shape)
                              for w in (slope, curve)]
                statistic, last = best_cuts(*histograms)
                tree_asks[first:first + n_nodes], tree_most[first:first + n_nodes] = statistic, uppers[statistic, last]
                node = 2 * node + 1 + (binned[statistic[node - first], rows] > last[node - first])
            leaf = node - n_inner
            sums = [np.bincount(leaf, w, n_inner + 1) for w in (slope, curve)]
            leaves = RATE * sums[0] / (sums[1] + PENALTY)
            odds += leaves[leaf]
            asks.append(tree_asks)
            most.append(tree_most)
            adds.append(leaves)
    return Trees(start, np.array(asks), np.array(most), np.array(adds))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Trees:
    """Fit the trees on at most ``TRAINING_ROWS`` labelled documents.

    An id that is null or has both labels teaches nothing.
    """
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
             .where("_id is not null and _label in (0, 1)")
             .groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_other"))
             .where("_label = _other").select("_id", "_label"))
    drawn = known.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py()) for t in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_label"], pa.array(found, pa.list_(pa.float64()))],
                                             ["id", "label", "found"])

    rows = (texts.join(F.broadcast(drawn), "_id").select(F.col("_id").cast("string"), "_label", "_text")
            .mapInArrow(measure, "id string, label int, found array<double>")
            .groupBy("id").agg(F.min("label").alias("label"), F.min("found").alias("found")).toPandas().sort_values("id"))
    return fit_trees(np.array(rows["found"].tolist()).reshape(-1, len(STATISTICS)), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Score every document by its text alone: doc_id, held_out, score and predicted.

    The labels of a third of the ids, marked ``held_out``, are not learnt from.
    A null text counts as empty.  If the labels hold only one value, or none,
    all scores are equal.  Repeated rows and rows without an id are scored like
    any other, and other columns are ignored.
    """
    trees = docs.sparkSession.sparkContext.broadcast(
        train(docs, labels.where(fold(id_col, 3) != 1), id_col, text_col, label_col))

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        values = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(trees.value.probabilities(values))

    return (docs.select(F.col(id_col).alias("doc_id"), (fold(id_col, 3) == 1).alias("held_out"),
                        judge(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table as ``labels.quality`` marks it."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
