"""Ridge regression with a coefficient for every value of a column, however many values there are.

Given all other coefficients, the best coefficient of a value follows from the
sums over its rows alone.  Put into the squared error, this leaves a problem in
the other coefficients only: the sums of products less one small term per value.
So the values stay in a distributed table, and the driver gets matrices whose
size depends on the number of the other features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sums_by_value(rows: DataFrame, column: str, features: list[str], label: str, fold: str) -> DataFrame:
    """Per value of ``column`` and fold, the sums of (1, features..., label): columns value, fold, sums.

    Rows where the column is null belong to no value.
    """
    totals = [F.count(F.lit(1)).cast("double"), *(F.sum(F.col(c).cast("double")) for c in [*features, label])]
    return (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"), F.col(fold).alias("fold"))
            .agg(F.array(*totals).alias("sums")))


def eliminated(sums: DataFrame, by_fold: dict[int, np.ndarray], penalty: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per fold, the sums of products of the other folds and of the fold itself, with the values' coefficients put in.

    ``by_fold`` has the plain sums of products.  The coefficients are those of
    the other folds' rows; a value that these lack has none.  The penalty must be above zero.
    """
    folds, width = sorted(by_fold), next(iter(by_fold.values())).shape[0]
    rows_outside = [sum(s[0, 0] for f, s in by_fold.items() if f != fold) for fold in folds]
    nothing = F.array(*[F.lit(0.0)] * width)
    per_value = (sums.groupBy("value").agg(F.map_from_entries(F.collect_list(F.struct("fold", "sums"))).alias("sums"))
                 .select(F.concat(*(F.coalesce(F.try_element_at("sums", F.lit(f)), nothing) for f in folds)).alias("sums")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(folds), 2, width, width))
        for batch in batches:
            table = batch["sums"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(folds), width)
            for i, n in enumerate(rows_outside):
                held, others = table[:, i], np.delete(table, i, axis=1).sum(axis=1)
                shares = others / (others[:, :1] + n * penalty)
                found[i, 0] -= others.T @ shares
                crossed = shares.T @ held
                found[i, 1] += (shares * held[:, :1]).T @ shares - crossed - crossed.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["cell", "total"])

    cells = per_value.mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    terms = np.zeros((len(folds), 2, width, width))
    found = cells.toPandas()
    terms.ravel()[found["cell"].to_numpy()] = found["total"].to_numpy()
    return {fold: (sum(s for f, s in by_fold.items() if f != fold) + terms[i, 0], by_fold[fold] + terms[i, 1])
            for i, fold in enumerate(folds)}


def effects(sums: DataFrame, weights: np.ndarray, penalty: float, n: float) -> DataFrame:
    """The coefficient of each value, beside the other weights, fitted on all ``n`` rows: columns value and effect."""
    errors = F.array(*(F.lit(float(e)) for e in [*-weights, 1.0]))
    missed = F.aggregate(F.zip_with("sums", errors, lambda s, e: s * e), F.lit(0.0), lambda total, part: total + part)
    return (sums.groupBy("value").agg((F.sum(missed) / (F.sum(F.col("sums")[0]) + F.lit(float(n * penalty)))).alias("effect")))
