"""Token-id files: frequency-ranked ids in byte-aligned variable-length code.

A file holds the documents of one contiguous range of doc_id, as many as make up ``FILE_IDS`` ids.  Ids are ranked
by how often the file uses them, so that the common ones take one byte; a
separate area of control bytes gives the number of bytes of four ranks each,
which a table of 256 entries decodes without a loop over ids.

Layout, little-endian: magic ``TIDS0001``; int64 counts of documents, ids,
ranked ids and data bytes; uint32 id of each rank; int64 doc_id and int64
length of each document; control bytes (four ids each, two bits an id, lowest
bits first); data bytes (each rank's low bytes first).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.llm.storage import open_read, open_write
from sunlit.llm.token_ids import default_tokenizer, encoder
from sunlit.session import new_work_dir

MAGIC = b"TIDS0001"
#: A file is closed at the first document that brings it to this many ids, so tasks hold no more at a time.
FILE_IDS = 8_000_000
#: For each control byte, the bytes taken by each of its four ids.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """The ids in order of falling frequency, the control bytes and the data bytes."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    by_rank = used[np.argsort(-counts[used], kind="stable")].astype("<u4")
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank_of[ids]
    width = np.ones(len(ids), np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        width += ranks >= limit
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = width - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    pieces = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = pieces[np.arange(4) < width[:, None]]
    return by_rank, np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The inverse of :func:`encode_ids`."""
    width = WIDTHS[control].ravel()[:n]
    at = np.cumsum(width) - width
    ranks = data[at].astype(np.uint32) if n else np.zeros(0, np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(width > k)
        ranks[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return by_rank[ranks]


def write_id_file(path: str, names: list[int], ids: list[np.ndarray]) -> int:
    """Write the token ids of some documents, and return their number."""
    by_rank, control, data = encode_ids(np.concatenate(ids))
    lengths = np.array([len(x) for x in ids], "<i8")
    with open_write(path) as out:
        out.write(MAGIC)
        out.write(np.array([len(names), lengths.sum(), len(by_rank), len(data)], "<i8").tobytes())
        for part in (by_rank, np.array(names, "<i8"), lengths):
            out.write(part.tobytes())
        out.write(control)
        out.write(data)
    return int(lengths.sum())


def write_id_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                   id_col: str = "doc_id", text_col: str = "text", file_ids: int = FILE_IDS) -> DataFrame:
    """Write every document's token ids, then ``end_id``, in ascending order of ``id_col``.

    Returns a small table of the files in order: path, and the number of ids
    in all files before it.  A null text has only the end id; a null id comes
    first and is stored as the smallest int64; repeated ids stay separate
    documents.  An empty table gives no files.  Other columns are ignored.
    A repeated task writes new files, and only the files of finished tasks
    are listed.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        names, ids, held = [], [], 0

        def close_file() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.tids"
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "path": [path], "n_ids": [write_id_file(path, names, ids)]})

        for batch in batches:
            for name, x in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode_each(batch.column(1)), strict=True):
                names.append(name)
                ids.append(np.append(x, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= file_ids:
                    yield close_file()
                    names, ids, held, number = [], [], 0, number + 1
        if names:
            yield close_file()

    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"),
                        F.col(text_col).alias("text"))
    files = (keyed.repartitionByRange("id").sortWithinPartitions("id")
             .mapInArrow(write, "part long, number long, path string, n_ids long"))
    written, before, rows = sorted(files.collect()), 0, []
    for *_, path, n_ids in written:
        rows.append((path, before))
        before += n_ids
    return spark.createDataFrame(rows, "path string, start long")


def read_id_file(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The doc ids, the number of token ids of each document, and all token ids in a row."""
    with open_read(path) as source:
        raw = source.read()
    if raw[:8] != MAGIC:
        raise ValueError(f"{path} is not a token-id file")
    n_docs, n_ids, n_ranks, n_data = np.frombuffer(raw, "<i8", 4, 8)
    at = 40
    by_rank = np.frombuffer(raw, "<u4", n_ranks, at)
    at += 4 * n_ranks
    names, lengths = np.frombuffer(raw, "<i8", 2 * n_docs, at).reshape(2, -1)
    at += 16 * n_docs
    control = np.frombuffer(raw, np.uint8, -(-n_ids // 4), at)
    data = np.frombuffer(raw, np.uint8, n_data, at + len(control))
    return names, lengths, decode_ids(by_rank, control, data, n_ids)


def read_documents(files: DataFrame) -> DataFrame:
    """Read id files back: per document its start among all ids, its length and a checksum.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names, lengths, ids = read_id_file(path)
                ends, raw = np.cumsum(lengths), memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(names, pa.int64(), mask=names == -2**63),
                    "start": start + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends, lengths, strict=True)],
                })

    n_files = max(1, files.count())
    return files.repartitionByRange(n_files, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None,
                   end_id: int = 1) -> DataFrame:
    """Write the whole ``documents`` table as token-id files and read them back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = write_id_files(docs, new_work_dir(spark, "token-ids"), tokenizer or default_tokenizer(), end_id)
    return read_documents(written)
