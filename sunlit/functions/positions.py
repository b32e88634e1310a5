"""0-based row positions in a global order, without a single-partition window.

A global ``row_number()`` moves every row into one task.  Here the rows are
range-partitioned on the order key (with a seeded random tie-breaker so a
hot key value spreads over several partitions), numbered within each
partition, and shifted by the running count of the partitions before it.
Only one count per partition reaches the driver, and the offsets join back
as a broadcast table whose size is the partition count.

The numbered rows are checkpointed to the shared checkpoint folder so that
the partition ids, the counts and the final positions all come from one
materialisation, even if an executor is lost midway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunlit.session import checkpoint_root

_PART, _LOCAL, _TIE = "__part", "__local", "__tie"


def number_within_ranges(df: DataFrame, order_cols: list[str], num_partitions: int | None, seed: int) -> DataFrame:
    """Rows in ordered ranges, one a partition, with the partition's number and each row's place in it, from 0."""
    keys = [F.col(c).asc_nulls_first() for c in order_cols] + [F.col(_TIE)]
    ranged = df.withColumn(_TIE, F.rand(seed))
    # Without an explicit count, AQE sizes the range partitions from the data;
    # merged partitions stay contiguous ranges, so the numbering holds.
    ranged = (ranged.repartitionByRange(num_partitions, *keys) if num_partitions
              else ranged.repartitionByRange(*keys))
    # The number that a row gets here has the partition in its upper 31 bits and counts up within it.
    numbered = ranged.sortWithinPartitions(*keys).withColumn(_LOCAL, F.monotonically_increasing_id())
    return (numbered.withColumn(_PART, F.shiftright(_LOCAL, 33).cast("int"))
            .withColumn(_LOCAL, F.col(_LOCAL).bitwiseAND(F.lit((1 << 33) - 1))))


def with_positions(df: DataFrame, order_cols: list[str], position_col: str = "position",
                   num_partitions: int | None = None, seed: int = 17) -> tuple[DataFrame, int]:
    """Add ``position_col`` (long, 0..n-1) following ascending ``order_cols``.

    Returns the numbered rows and their count n.  Rows equal in every order
    column are interchangeable and receive consecutive positions in an
    arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    numbered = number_within_ranges(df, order_cols, num_partitions, seed).checkpoint(eager=True)
    counts = sorted(
        (r[_PART], r["n"])
        for r in numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, __offset long")
    positioned = (
        numbered.join(F.broadcast(offset_df), _PART)
        .withColumn(position_col, (F.col("__offset") + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, _TIE, "__offset")
    )
    return positioned, running


def contiguous_fold(position: F.Column, n: int, k: int) -> F.Column:
    """Fold of a 0-based position when n rows are cut into k contiguous folds.

    The first ``n % k`` folds hold ``n // k + 1`` rows and the rest ``n // k``.
    """
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return position.cast("int")
    return (
        F.when(position < F.lit(big), F.floor(position / F.lit(q + 1)))
        .otherwise(F.lit(r) + F.floor((position - F.lit(big)) / F.lit(q)))
        .cast("int")
    )
