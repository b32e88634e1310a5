"""Whole texts in blocks that several passes read, and totals that blocks exchange by key.

Some operators must know, for every word or passage of a text, how often the
corpus has it.  Shuffling each occurrence would cost many times the input.
Here the texts are written once as blocks of limited size, the row groups of
Parquet files or pieces of them.  A block sends the distinct keys that it
holds, packed and sorted, to the task for their range of keys; that task adds
up all blocks' values and replies to each block in the order of its keys.  A
later pass over the same block picks the replies up.  A hot key is sent once
by each block.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sunlit.llm.storage import open_read

SENT = "block string, bucket long, keys binary, numbers binary"
#: Bytes of a block at most, but for the last few rows: a block's task needs many times its size in memory.
BLOCK_BYTES = 64 << 20
#: Rows written at most before the size of the block is looked at again.
ROWS_UNCHECKED = 100
#: Tasks that look for the blocks in the files.
FILES_AT_ONCE = 64
#: Rows read from a block at a time.
ROWS = 2000
#: Keys that are sent at a time, but for those of one bucket.
KEYS = 1 << 18


def pack(numbers: np.ndarray, size: int = 8) -> bytes:
    """Unsigned numbers of ``size`` bytes each, the highest bytes of all first, so that zeros lie together."""
    return numbers.astype(f">u{size}").view(np.uint8).reshape(-1, size).T.tobytes()


def unpack(raw: bytes, size: int = 8) -> np.ndarray:
    raw = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T)
    return raw.view(f">u{size}").ravel().astype(f"u{size}")


def write_blocks(docs: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write a table as blocks; returns the table of their names, one task each, and their number.

    However large the parts are in which the table is read, no block is larger than ``BLOCK_BYTES``.
    """
    # Pages stay small, so that writing takes little memory.  A row group is limited by its compressed size, so
    # one that compresses very well makes several blocks.  Dictionaries would hide the size of repeated texts.
    limits = {"parquet.block.size": BLOCK_BYTES // 4, "parquet.page.size.row.check.max": ROWS_UNCHECKED,
              "parquet.enable.dictionary": "false"}
    docs.write.options(compression="zstd", **limits).parquet(folder)
    spark = docs.sparkSession
    paths = spark.read.schema(docs.schema).parquet(folder).inputFiles()
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, min(len(paths), FILES_AT_ONCE)))
    limit = BLOCK_BYTES
    names = [r["block"] for r in files.mapInArrow(lambda paths: name_blocks(paths, limit), "block string").collect()]
    blocks = spark.createDataFrame([(n,) for n in sorted(names)], "block string")
    return blocks.repartitionByRange(max(1, len(names)), "block"), len(names)


def name_blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The blocks in each file: its path, the number of the row group, the block's first row there and the row after it."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_read(path) as source:
                footer = pq.ParquetFile(source).metadata
                groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
            names = [f"{path}#{i}#{first}#{end}" for i, group in enumerate(groups)
                     for first, end in itertools.pairwise(cut_rows(path, i, group, limit))]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["block"])


def cut_rows(path: str, number: int, group: pq.RowGroupMetaData, limit: int) -> list[int]:
    """Where to cut a row group, first and last row included, so that its pieces are of about equal size below the limit."""
    cuts, n_pieces, held, at = [0], -(-group.total_byte_size // limit), 0, 0
    for rows in read_file(path, rows=ROWS_UNCHECKED, groups=[number]) if n_pieces > 1 else ():
        if at and held + rows.nbytes > group.total_byte_size / n_pieces:
            cuts.append(at)
            held = 0
        held, at = held + rows.nbytes, at + len(rows)
    return [*cuts, group.num_rows]


def read_file(path: str, columns: list[str] | None = None, rows: int = ROWS, groups: list[int] | None = None,
              ) -> Iterator[pa.RecordBatch]:
    """The rows of a Parquet file, or of some of its row groups, a few at a time."""
    with open_read(path) as source:
        file = pq.ParquetFile(source)
        groups = range(file.num_row_groups) if groups is None else groups
        yield from file.iter_batches(rows, row_groups=list(groups), columns=columns, use_threads=False)


def read_block(block: str, columns: list[str] | None = None, rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    path, group, first, end = block.rsplit("#", 3)
    at, first, end = 0, int(first), int(end)
    for batch in read_file(path, columns, rows, [int(group)]):
        part = batch[max(0, first - at):max(0, end - at)]
        at += len(batch)
        if len(part):
            yield part
        if at >= end:
            return


def even_edges(n_buckets: int) -> np.ndarray:
    """The smallest keys of all buckets but the first, for keys that are spread evenly."""
    return np.linspace(0, 2.0**64, n_buckets + 1)[1:-1].astype(np.uint64)


def bucket_slices(keys: np.ndarray, buckets: int | np.ndarray) -> Iterator[tuple[int, slice]]:
    """Ranges of sorted 64-bit keys, each with the number of its bucket.

    ``buckets`` is the number of even buckets or the edges between them.
    """
    edges = even_edges(buckets) if isinstance(buckets, int) else buckets
    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        yield bucket, slice(int(cuts[bucket]), int(cuts[bucket + 1]))


def sent_frames(block: str, keys: np.ndarray, numbers: np.ndarray, buckets: int | np.ndarray) -> Iterator[pd.DataFrame]:
    """A block's distinct sorted keys and their numbers, packed by bucket, a few buckets at a time."""
    rows, n = [], 0
    for bucket, part in bucket_slices(keys, buckets):
        rows.append((block, bucket, pack(np.diff(keys[part], prepend=np.uint64(0))), pack(numbers[part])))
        n += part.stop - part.start
        if n >= KEYS:
            yield pd.DataFrame(rows, columns=["block", "bucket", "keys", "numbers"])
            rows, n = [], 0
    yield pd.DataFrame(rows, columns=["block", "bucket", "keys", "numbers"])


def sent_rows(block: str, keys: np.ndarray, numbers: np.ndarray, buckets: int | np.ndarray) -> pd.DataFrame:
    """The same in one frame."""
    return pd.concat(list(sent_frames(block, keys, numbers, buckets)), ignore_index=True)


def unpack_keys(raw: bytes) -> np.ndarray:
    """The sorted keys of a sent row."""
    return np.cumsum(unpack(raw), dtype=np.uint64)


def add_up(frame: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys that each row sends, their totals over all rows, and the totals of the distinct keys."""
    keys = [unpack_keys(k) for k in frame["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=np.concatenate([unpack(n) for n in frame["numbers"]]), minlength=len(distinct))
    return keys, np.split(totals[at].astype(np.uint64), np.cumsum([len(k) for k in keys])[:-1]), totals


def by_bucket(sent: DataFrame, n_blocks: int) -> GroupedData:
    """Group by bucket in as many tasks as there are blocks, however small the packed rows are."""
    return sent.repartition(max(1, n_blocks), "bucket").groupBy("bucket")


def total_by_key(sent: DataFrame, n_blocks: int) -> DataFrame:
    """Reply to each block and bucket with its keys' totals over all blocks.

    ``n_keys`` is the number of the bucket's keys with a total above zero.
    """

    def reply(frame: pd.DataFrame) -> pd.DataFrame:
        _, replies, totals = add_up(frame)
        return pd.DataFrame({"block": frame["block"], "bucket": frame["bucket"], "totals": [pack(r) for r in replies],
                             "n_keys": int((totals > 0).sum())})

    return by_bucket(sent, n_blocks).applyInPandas(reply, "block string, bucket long, totals binary, n_keys long")


def with_replies(blocks: DataFrame, n_blocks: int, replies: DataFrame, column: str) -> DataFrame:
    """The table of blocks with each block's replies, in the order of its keys."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("bucket", column))), lambda r: r[column])
    return (blocks.join(replies.groupBy("block").agg(ordered.alias(column)), "block", "left")
            .repartitionByRange(max(1, n_blocks), "block"))


def unpack_replies(replies) -> np.ndarray:
    return np.concatenate([unpack(r) for r in replies]) if replies is not None and len(replies) else np.zeros(0, np.uint64)


def each_block(blocks: DataFrame, work: Callable[..., Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Call ``work`` with the columns of every row of a table of blocks."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = list(frame.itertuples(index=False, name=None))
            del frame  # so that the work can let go of large columns that it has read
            while rows:
                yield from work(*rows.pop(0))

    return blocks.mapInPandas(run, schema)
