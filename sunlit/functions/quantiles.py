"""Exact and approximate column quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a column
in a single buffer, which does not survive a table of billions of distinct
doubles.  ``exact_quantiles`` instead finds the order statistics it needs by
repeated histogram refinement:

1. one pass counts the values, the infinities and the finite range of every
   column, and takes an even sample of each;
2. each wanted rank starts with a bracket of sample quantiles around it (or
   the finite range); a first pass checks these brackets by counting the
   values below, inside and above them; a pass splits every open bracket into
   equal-width buckets and counts values, minimum and maximum per bucket;
3. the bucket holding the rank becomes the new bracket, tightened to the
   bucket's own minimum and maximum, until the bracket holds one distinct
   value or few enough values to collect and sort.

Each task sorts the columns of its rows in chunks, so that a bracket is a slice,
and sends one row per bucket, however many values it has read.  Only bucket counts (bounded by buckets x ranks) and the final small brackets
reach the driver.  The result interpolates linearly between order
statistics: quantile p sits at position p*(n-1) of the ascending non-null
values, with -infinity below and +infinity above every number.

``approx_quantiles`` is the one-pass alternative for very large tables, with
a rank error bounded by ``relative_error``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
COLLECT_BUDGET = 2_000_000   # values gathered on the driver per collect pass, all targets together
MAX_PASSES = 200
SAMPLE = 2000                 # values that each task samples from a column at most
SKETCH_MARGIN = 0.02          # rank error that brackets from the sample allow for
CHUNK = 100_000               # rows sorted at a time

_INF = float("inf")


@dataclass
class _Target:
    column: int        # index of the column in the long table
    rank: int          # rank among the finite values, 0-based
    lo: float          # bracket, closed on both ends
    hi: float
    below: int         # finite values strictly below lo
    count: int         # values inside the bracket
    value: float | None = None
    seeded: bool = False   # bracket taken from the sketch, not yet checked by counting


def _probs_by_column(columns, probs):
    if isinstance(probs, dict):
        return {c: list(probs[c]) for c in columns}
    return {c: list(probs) for c in columns}


def _sorted_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The non-null values of each column in ascending order, for some rows at a time."""
    def ordered(held: list[pa.RecordBatch]) -> list[np.ndarray]:
        table = pa.Table.from_batches(held)
        values = [c.drop_null().to_numpy() + 0.0 for c in table.columns]  # no negative zeros
        return [np.sort(v[~np.isnan(v)]) for v in values]

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= CHUNK:
            yield ordered(held)
            held, n = [], 0
    if held:
        yield ordered(held)


def _finite(values: np.ndarray) -> np.ndarray:
    return values[np.searchsorted(values, -_INF, "right"):np.searchsorted(values, _INF)]


def _column_stats(data: DataFrame, sketch_probs: list[float]) -> tuple[dict[int, tuple], dict[int, list]]:
    """Counts, infinities, finite range and sample quantiles per column, in one pass."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for columns in _sorted_columns(batches):
            for i, values in enumerate(columns):
                finite = _finite(values)
                n, n_neg, n_pos, lo, hi, step, sample = found.get(i, (0, 0, 0, _INF, -_INF, 1, np.zeros(0)))
                if len(finite):
                    lo, hi = min(lo, finite[0]), max(hi, finite[-1])
                sample = np.append(sample, finite[step // 2::step])
                while len(sample) > SAMPLE:  # each sampled value stands for ``step`` values
                    sample, step = np.sort(sample)[1::2], step * 2
                found[i] = (n + len(values), n_neg + int(np.searchsorted(values, -_INF, "right")),
                            n_pos + len(values) - int(np.searchsorted(values, _INF)), lo, hi, step, sample)
        rows = [dict(zip(("ci", "n", "n_neg", "n_pos", "lo", "hi", "step", "sample"), (i, *f), strict=True)) for i, f in found.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("ci", pa.int32()), *((c, pa.int64()) for c in ("n", "n_neg", "n_pos")), ("lo", pa.float64()), ("hi", pa.float64()),
                 ("step", pa.int64()), ("sample", pa.list_(pa.float64()))]))

    parts: dict[int, list] = {i: [] for i in range(len(data.columns))}
    for r in data.mapInArrow(look, "ci int, n long, n_neg long, n_pos long, lo double, hi double, step long, sample array<double>").collect():
        parts[r["ci"]].append(r)
    stats, sketches = {}, {}
    for i, rows in parts.items():
        stats[i] = (*(sum(r[c] for r in rows) for c in ("n", "n_neg", "n_pos")),
                    min((r["lo"] for r in rows), default=None), max((r["hi"] for r in rows), default=None))
        sample = np.array([v for r in rows for v in r["sample"]])
        if len(sample):
            order = np.argsort(sample)
            shares = np.cumsum(np.repeat([float(r["step"]) for r in rows], [len(r["sample"]) for r in rows])[order])
            at = np.searchsorted(shares, np.array(sketch_probs) * shares[-1])
            sketches[i] = sample[order][np.minimum(at, len(sample) - 1)].tolist()
    return stats, sketches


def _buckets(values: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """The bucket of each value between two bounds; it never falls as the values rise."""
    half = hi * 0.5 - lo * 0.5
    if half <= 0:
        return np.where(values > lo, BUCKETS - 1, 0)
    return np.minimum((values * 0.5 - lo * 0.5) / half * BUCKETS, BUCKETS - 1).astype(np.int64)


def _refine(data: DataFrame, targets: list[_Target], seeded: bool = False) -> None:
    """One histogram pass over every open bracket.

    A seeded pass checks brackets taken from the sample: it also counts the
    finite values below the bracket (bucket 0) and above it (the last bucket),
    so the rank is always found.
    """
    brackets = sorted({(t.column, t.lo, t.hi) for t in targets})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = len(brackets), BUCKETS + 2
        n, low, high = np.zeros(shape, np.int64), np.full(shape, _INF), np.full(shape, -_INF)
        for columns in _sorted_columns(batches):
            for i, (column, lo, hi) in enumerate(brackets):
                values = _finite(columns[column])
                a, b = int(np.searchsorted(values, lo)), int(np.searchsorted(values, hi, "right"))
                bucket = _buckets(values[a:b], lo, hi) + 1
                if seeded:
                    bucket = np.concatenate([np.zeros(a, np.int64), bucket, np.full(len(values) - b, BUCKETS + 1)])
                else:
                    values = values[a:b]
                if not len(values):
                    continue
                ends = np.append(np.flatnonzero(np.diff(bucket)), len(values) - 1)
                starts, at = np.append(0, ends[:-1] + 1), bucket[ends]
                n[i, at] += ends - starts + 1
                low[i, at] = np.minimum(low[i, at], values[starts])
                high[i, at] = np.maximum(high[i, at], values[ends])
        t, b = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(t), pa.array(b), pa.array(n[t, b]), pa.array(low[t, b]), pa.array(high[t, b])],
                                         ["t", "b", "n", "lo", "hi"])

    rows = (data.mapInArrow(count, "t long, b long, n long, lo double, hi double")
            .groupBy("t", "b").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect())
    by_bracket: dict[tuple, list] = {}
    for r in sorted(rows, key=lambda r: r["b"]):
        by_bracket.setdefault(brackets[r["t"]], []).append(r)
    for t in targets:
        acc = 0 if seeded else t.below
        for r in by_bracket.get((t.column, t.lo, t.hi), []):
            if t.rank < acc + r["n"]:
                t.lo, t.hi, t.below, t.count = r["lo"], r["hi"], acc, r["n"]
                t.seeded = False
                break
            acc += r["n"]
        else:
            raise RuntimeError(f"rank {t.rank} not found in its bracket")


def _collect(data: DataFrame, targets: list[_Target]) -> None:
    """Gather the few values of each small bracket and pick the rank."""
    brackets = sorted({(t.column, t.lo, t.hi) for t in targets})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _sorted_columns(batches):
            found = [columns[c][np.searchsorted(columns[c], lo):np.searchsorted(columns[c], hi, "right")] for c, lo, hi in brackets]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])),
                                              pa.array(np.concatenate(found))], ["t", "v"])

    found = data.mapInArrow(gather, "t long, v double").toArrow()
    bracket, values = found["t"].to_numpy(), found["v"].to_numpy()
    order = np.lexsort((values, bracket))
    first = dict(zip(brackets, np.searchsorted(bracket[order], np.arange(len(brackets))).tolist(), strict=True))
    for t in targets:
        t.value = float(values[order[first[t.column, t.lo, t.hi] + t.rank - t.below]])


def _seed(t: _Target, sketch_probs: list[float], sketch: list | None) -> None:
    """Narrow a target's bracket to sample quantiles around its rank, to be checked by counting."""
    if not sketch or t.count < 2:
        return
    n_f = t.count
    q = t.rank / n_f
    margin = SKETCH_MARGIN * 0.9
    below = [v for p, v in zip(sketch_probs, sketch) if p <= q - margin and v is not None]
    above = [v for p, v in zip(sketch_probs, sketch) if p >= q + margin and v is not None]
    lo = max(below) if below else t.lo
    hi = min(above) if above else t.hi
    lo, hi = max(lo, t.lo), min(hi, t.hi)
    if lo <= hi:
        t.lo, t.hi, t.seeded = lo, hi, True


def interpolate(a: float, b: float, frac: float) -> float:
    if frac == 0 or a == b:
        return a
    if math.isinf(a) or math.isinf(b):
        return b if b == _INF else a
    return a + frac * (b - a)


def exact_order_statistics(df: DataFrame, columns: list[str], probs,
                           persist: bool = False) -> dict[str, list[tuple[float, float, float] | None]]:
    """The two neighbouring values behind each quantile, and how far it lies from the first to the second.

    ``probs`` is one list of probabilities for every column, or a dict from
    column to its own list.  A column without non-null values gets ``None``.
    Nulls are ignored; NaN must already be null.

    Each pass evaluates the wanted columns of ``df`` again, which should be a
    written table plus cheap projections; others can be kept between the
    passes with ``persist``.
    """
    wanted = _probs_by_column(columns, probs)
    data = df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)))
    sketch_probs = sorted({min(1.0, max(0.0, p + d)) for c in columns for p in wanted[c]
                           for d in (-SKETCH_MARGIN, SKETCH_MARGIN)})
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats, sketches = _column_stats(data, sketch_probs)
        plan: dict[str, list] = {}
        targets: dict[tuple[int, int], _Target] = {}
        fixed: dict[tuple[int, int], float] = {}
        for ci, c in enumerate(columns):
            n, n_neg, n_pos, lo, hi = stats[ci]
            plan[c] = []
            for p in wanted[c]:
                if not n:
                    plan[c].append(None)
                    continue
                pos = p * (n - 1)
                k = int(math.floor(pos))
                frac = pos - k
                ranks = [k] + ([k + 1] if frac > 0 and k + 1 < n else [])
                plan[c].append((ranks, frac))
                for r in ranks:
                    if r < n_neg:
                        fixed[(ci, r)] = -_INF
                    elif r >= n - n_pos:
                        fixed[(ci, r)] = _INF
                    elif (ci, r) not in targets:
                        t = _Target(ci, r - n_neg, lo, hi, 0, n - n_neg - n_pos)
                        _seed(t, sketch_probs, sketches.get(ci))
                        targets[(ci, r)] = t
        open_targets = list(targets.values())
        seeded = [t for t in open_targets if t.seeded]
        if seeded:
            _refine(data, seeded, seeded=True)
        for _ in range(MAX_PASSES):
            for t in open_targets:
                if t.lo == t.hi:
                    t.value = t.lo
            open_targets = [t for t in open_targets if t.value is None]
            if not open_targets:
                break
            limit = max(COLLECT_BUDGET // len(open_targets), 1)
            small = [t for t in open_targets if t.count <= limit]
            large = [t for t in open_targets if t.count > limit]
            if small:
                _collect(data, small)
            if large:
                _refine(data, large)
            open_targets = [t for t in open_targets if t.value is None]
        else:
            raise RuntimeError("quantile refinement did not converge")
        out: dict[str, list[float | None]] = {}
        for ci, c in enumerate(columns):
            vals = []
            for entry in plan[c]:
                if entry is None:
                    vals.append(None)
                    continue
                ranks, frac = entry
                got = [fixed[(ci, r)] if (ci, r) in fixed else targets[(ci, r)].value
                       for r in ranks]
                vals.append((got[0], got[-1], frac))
            out[c] = vals
        return out
    finally:
        if persist:
            data.unpersist()


def exact_quantiles(df: DataFrame, columns: list[str], probs,
                    persist: bool = False) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles of double columns; see ``exact_order_statistics``."""
    found = exact_order_statistics(df, columns, probs, persist)
    return {c: [v and interpolate(*v) for v in values] for c, values in found.items()}


def approx_quantiles(df: DataFrame, columns: list[str], probs,
                     relative_error: float = 1e-4) -> dict[str, list[float | None]]:
    """One-pass approximate quantiles (Greenwald-Khanna summaries merged across tasks).

    Each value's rank is within ``relative_error * n`` of the exact rank; the
    values are order statistics and do not interpolate.
    """
    wanted = _probs_by_column(columns, probs)
    accuracy = int(math.ceil(1.0 / relative_error))
    aggs = [
        F.percentile_approx(F.col(c), wanted[c], accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        vals = row[f"q{i}"]
        out[c] = list(vals) if vals is not None else [None] * len(wanted[c])
    return out


def quantiles(df: DataFrame, columns: list[str], probs, method: str = "exact",
              relative_error: float = 1e-4) -> dict[str, list[float | None]]:
    """Dispatch to the exact or the approximate method."""
    if method == "exact":
        return exact_quantiles(df, columns, probs)
    if method == "approx":
        return approx_quantiles(df, columns, probs, relative_error)
    raise ValueError(f"unknown quantile method {method!r}; use 'exact' or 'approx'")
