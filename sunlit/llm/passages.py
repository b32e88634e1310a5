"""Removal of passages that an earlier document already has, byte by byte.

Every window of ``WINDOW`` bytes is a suffix cut off at that length.  Windows
are dealt out by the smallest hash of the short byte runs within them, which
equal windows share, so neighbouring windows travel together as one stretch
of text.  Only stretches whose smallest hash occurs in several documents are
sent at all, once from each block.  Where very many stretches have the same
smallest hash, as around a common phrase, their windows travel alone and are
dealt out by a hash of all their bytes.  Each task then orders its windows by
most-significant-digit radix passes of eight bytes and drops those that are
alone after a pass; what is left after the last pass are exactly the repeated
windows.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from sunlit.llm.blocks import (SENT, add_up, bucket_slices, by_bucket, each_block, pack, read_block, sent_rows,
                               unpack_replies, with_replies, write_blocks)
from sunlit.session import new_work_dir

#: Bytes of a repeated passage at least, and of the runs whose hashes deal the windows out.
WINDOW, RUN = 50, 20
#: Windows in a stretch at most: one bit of a 32-bit reply each.
STRETCH = WINDOW - RUN + 1
#: Stretches with one key that travel together at most; the windows of a more common key travel alone.
CROWD = 20_000
#: Keys have this bit clear; it marks the crowded ones.
CROWDED = np.uint64(1)
#: A block's number for a key is so many times its stretches, plus 1 or 2 for one or several documents.
PER_STRETCH = 1 << 24
#: Documents taken from a block at a time: few, so that their arrays stay in the processor's cache.
ROWS = 100
#: Stretches that a block sends at a time, but for those of one bucket.
SENT_AT_ONCE = 1 << 14
#: Documents without an id come last.
NO_ID = 2**63 - 1

STRETCHES = "block string, bucket long, firsts binary, sizes binary, text binary, n long"


def numbers_at(text: np.ndarray, dtype: str) -> np.ndarray:
    """The big-endian number that starts at each byte, where one fits."""
    size = np.dtype(dtype).itemsize
    return np.ndarray(max(0, len(text) - size + 1), dtype, text, strides=(1,))


def stretches(text: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, numbers of windows, hash keys and documents of the stretches of a text.

    A stretch is a run of consecutive windows of one document with the same
    smallest hash.
    """
    none = np.zeros(0, np.int64)
    if len(text) < WINDOW:
        return none, none, none.astype(np.uint64), none
    n = len(text) - RUN + 1
    eight, four = numbers_at(text, "<u8"), numbers_at(text, "<u4")
    low = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    low ^= eight[8:n + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    low ^= four[16:n + 16] * np.uint64(0x165667B19E3779F9)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    reach = 1
    while reach < STRETCH:  # smallest hash of the next 2, 4, 8 ... runs
        more = min(reach, STRETCH - reach)
        low = np.minimum(low[:len(low) - more], low[more:])
        reach += more
    valid = np.ones(len(low), bool)
    for back in range(1, WINDOW):  # windows that would cross into the next document
        ends = doc_ends - back
        valid[ends[(ends >= 0) & (ends < len(low))]] = False
    starts = doc_ends[:-1][doc_ends[:-1] < len(low)]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | ~valid[:-1]
    new[starts] = True
    first = np.flatnonzero(new & valid)
    last = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    sizes = last - first + 1
    pieces = -(-sizes // STRETCH)  # a text that repeats itself can keep one smallest hash for long
    if (pieces > 1).any():
        within = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        rest = np.repeat(sizes, pieces) - within * STRETCH
        first, sizes = np.repeat(first, pieces) + within * STRETCH, np.minimum(rest, STRETCH)
    # Smallest hashes crowd near zero: spread them evenly, and keep the 48 bits that tell them apart.
    keys = low[first] * np.uint64(0x9FB21C651E98DF25) & ~np.uint64(0xFFFF)
    return first, sizes, keys, np.searchsorted(doc_ends, first, side="right")


def text_parts(block: str, id_col: str, text_col: str, columns: list[str] | None = None,
               ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a block, the bytes of their texts in a row, the end of each text, and its id."""
    for rows in read_block(block, columns, ROWS):
        texts = [(t or "").encode() for t in rows[text_col].to_pylist()]
        ids = [NO_ID if i is None else i for i in rows[id_col].to_pylist()]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        yield rows, np.frombuffer(b"".join(texts), np.uint8), ends, np.array(ids, np.int64)


def shared_keys(block: str, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a block in order, with the number of their stretches and whether several documents have them."""
    keys, ids = [], []
    for _, text, ends, names in text_parts(block, id_col, text_col, [id_col, text_col]):
        _, _, key, doc = stretches(text, ends)
        keys.append(key)
        ids.append(names[doc])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    keys, ids = np.concatenate(keys), np.concatenate(ids)
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, np.zeros(0, np.uint64)
    several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    n = np.diff(np.append(first, len(keys)))
    return keys[first], (n * PER_STRETCH + several + 1).astype(np.uint64)


def choose_shared(frame: pd.DataFrame) -> pd.DataFrame:
    """Reply to each block with those of its keys that several documents have, the crowded ones marked."""
    keys, totals, _ = add_up(frame)
    unit = np.uint64(PER_STRETCH)
    shared = [(k | np.where(t // unit > CROWD, CROWDED, np.uint64(0)))[t % unit > 1] for k, t in zip(keys, totals, strict=True)]
    return pd.DataFrame({"block": frame["block"], "bucket": frame["bucket"], "shared": [pack(k) for k in shared]})


def repeated_windows(text: np.ndarray, starts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which windows also occur with a smaller first document, by radix passes.

    ``starts`` are the windows' places in ``text`` and ``firsts`` the smallest
    id of a document that has them.
    """
    repeated = np.zeros(len(starts), bool)
    alive, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    eight, two = numbers_at(text, ">u8"), numbers_at(text, ">u2")
    for digit in range(0, WINDOW, 8):
        source = eight if digit + 8 <= WINDOW else two
        value = source[starts[alive] + digit].astype(np.uint64)
        if digit:  # most groups agree on all that follows: only the others are put in order
            uneven = np.zeros(int(group[-1]) + 1, bool)
            uneven[group[1:][(value[1:] != value[:-1]) & (group[1:] == group[:-1])]] = True
            mixed = np.flatnonzero(uneven[group])
            order = mixed[np.lexsort((value[mixed], group[mixed]))]
            alive[mixed], value[mixed] = alive[order], value[order]
        else:
            order = np.argsort(value)
            alive, value = alive[order], value[order]
        same = (value[1:] == value[:-1]) & (group[1:] == group[:-1])
        together = np.append(same, False)[:len(alive)]
        together[1:] |= same
        group = np.cumsum(np.append(True, ~same)[:len(alive)])[together]
        alive = alive[together]
        if not len(alive):
            return repeated
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.minimum.reduceat(firsts[alive], first)
    repeated[alive] = firsts[alive] > np.repeat(least, np.diff(np.append(first, len(alive))))
    return repeated


def judge_stretches(frame: pd.DataFrame) -> pd.DataFrame:
    """Reply to each block with a bit per window: whether a smaller document has it too."""
    text = np.frombuffer(b"".join(frame["text"]), np.uint8)
    sizes = np.concatenate([np.frombuffer(s, np.uint8) for s in frame["sizes"]]).astype(np.int64)
    firsts = np.concatenate([np.frombuffer(f, np.int64) for f in frame["firsts"]])
    lengths = sizes + WINDOW - 1
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    repeated = repeated_windows(text, begins[owner] + within, firsts[owner])
    bits = np.bincount(owner, weights=repeated * 2.0**within, minlength=len(sizes)).astype(np.uint64)
    replies = np.split(bits, np.cumsum(frame["n"].to_numpy())[:-1])
    return pd.DataFrame({"block": frame["block"], "bucket": frame["bucket"], "bits": [pack(r) for r in replies]})


def shared_stretches(text: np.ndarray, ends: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, bytes, int, int]]:
    """Start, number of windows, bytes, document and key of each stretch with a shared key.

    With a crowded key, each window is a stretch of its own and its key a hash of its bytes.
    """
    first, sizes, keys, doc = stretches(text, ends)
    if not len(shared):
        return
    found = shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)]
    kept = np.flatnonzero(found & ~CROWDED == keys)
    raw = text.tobytes()
    for a, n, d, k, crowded in zip(*(x[kept].tolist() for x in (first, sizes, doc, keys, found & CROWDED)), strict=True):
        if crowded:
            for at in range(a, a + n):
                window = raw[at:at + WINDOW]
                yield at, 1, window, d, xxh64_intdigest(window)
        else:
            yield a, n, raw[a:a + n + WINDOW - 1], d, k


def remove_repeats(docs: DataFrame, finish: Callable[[pa.RecordBatch, list[bytes], list[int]], pa.RecordBatch],
                   schema, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each text the bytes of every window that also starts in a document with a smaller id.

    ``finish`` gets the rows of the table, each text's remaining bytes and the
    number of runs removed from it, and returns the rows of the result.  Windows
    are judged on the texts as they came.  A null text is empty; documents
    without an id come after all others; documents with equal ids leave each
    other alone.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "passages")
    blocks, n_blocks = write_blocks(docs, f"{folder}/blocks")

    def send_keys(block: str) -> Iterator[pd.DataFrame]:
        keys, several = shared_keys(block, id_col, text_col)
        yield sent_rows(block, keys, several, n_blocks)

    (by_bucket(each_block(blocks, send_keys, SENT), n_blocks)
     .applyInPandas(choose_shared, "block string, bucket long, shared binary").write.parquet(f"{folder}/keys"))
    keys = with_replies(blocks, n_blocks, spark.read.parquet(f"{folder}/keys"), "shared")

    columns = ["block", "bucket", "firsts", "sizes", "text", "n"]

    def send_stretches(block: str, shared) -> Iterator[pd.DataFrame]:
        known, shared = Pieces(), unpack_replies(shared)
        for _, text, ends, ids in text_parts(block, id_col, text_col, [id_col, text_col]):
            known.note(shared_stretches(text, ends, shared), ids)
        order, names = known.order(), list(known.numbers)
        pieces, keys, firsts = [names[i] for i in order], known.keys()[order], known.firsts()[order]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) - WINDOW + 1
        rows, n = [], 0
        for bucket, part in bucket_slices(keys, 4 * n_blocks):
            rows.append((block, bucket, firsts[part].tobytes(), sizes[part].astype(np.uint8).tobytes(), b"".join(pieces[part]),
                         part.stop - part.start))
            n += part.stop - part.start
            if n >= SENT_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows, n = [], 0
        yield pd.DataFrame(rows, columns=columns)

    (by_bucket(each_block(keys, send_stretches, STRETCHES), 4 * n_blocks)
     .applyInPandas(judge_stretches, "block string, bucket long, bits binary").write.parquet(f"{folder}/bits"))
    bits = with_replies(keys, n_blocks, spark.read.parquet(f"{folder}/bits"), "bits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, shared, judged in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                known, shared = Pieces(), unpack_replies(shared)
                places = [known.note(shared_stretches(text, ends, shared), ids)
                          for _, text, ends, ids in text_parts(block, id_col, text_col, [id_col, text_col])]
                firsts, order = known.firsts(), known.order()
                del known
                bits = np.empty(len(order), np.int64)
                bits[order] = unpack_replies(judged)
                for found, (rows, text, ends, ids) in zip(places, text_parts(block, id_col, text_col), strict=True):
                    starts, sizes, docs, pieces = found.astype(np.int64).T
                    # A later document of the block repeats all windows of the first one's stretch.
                    repeats = np.where(ids[docs] <= firsts[pieces], bits[pieces], (1 << sizes) - 1)
                    yield finish(rows, *keep_rest(text, ends, starts, repeats))

    return bits.select("block", "shared", "bits").mapInArrow(cut, schema)


class Pieces:
    """Distinct stretches of a block, numbered as they come, with their keys and the smallest ids of their documents."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self._keys, self._firsts = array("Q"), array("q")

    def note(self, found: Iterator[tuple[int, int, bytes, int, int]], ids: np.ndarray) -> np.ndarray:
        """Add stretches; returns a row for each with its start, number of windows, document and number."""
        ids, rows = ids.tolist(), array("i")
        for start, n, piece, doc, key in found:
            number = self.numbers.setdefault(piece, len(self.numbers))
            if number == len(self._keys):
                self._keys.append(key)
                self._firsts.append(ids[doc])
            elif ids[doc] < self._firsts[number]:
                self._firsts[number] = ids[doc]
            rows.extend((start, n, doc, number))
        return np.array(rows, np.int32).reshape(-1, 4)

    def keys(self) -> np.ndarray:
        return np.array(self._keys, np.uint64)

    def firsts(self) -> np.ndarray:
        return np.array(self._firsts, np.int64)

    def order(self) -> np.ndarray:
        """The stretches' numbers in order of their keys."""
        return np.argsort(self.keys(), kind="stable")


def keep_rest(text: np.ndarray, ends: np.ndarray, starts: np.ndarray, bits: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Each text without its repeated windows, and the number of runs that this removes.

    ``starts`` are those of the stretches, and ``bits`` have one for every repeated window.
    """
    marks = np.zeros(len(text) + 1, np.int32)
    for window in range(STRETCH):
        here = starts[bits >> window & 1 == 1] + window
        np.add.at(marks, here, 1)
        np.add.at(marks, here + WINDOW, -1)
    gone = np.append(np.cumsum(marks[:-1]) > 0, False)
    begins = np.append(0, ends[:-1])
    opens = gone & ~np.append(False, gone[:-1])
    opens[begins] |= gone[begins]
    opens[-1] = False
    runs = np.append(0, np.cumsum(opens))
    kept = [text[a:b][~gone[a:b]].tobytes() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
    return kept, (runs[ends] - runs[begins]).tolist()


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same table with repeated passages cut out of the texts.

    A character of which only some bytes are repeated is cut out whole.  A null
    text stays null, and every document stays, if with an empty text.
    """

    def finish(rows: pa.RecordBatch, kept: list[bytes], _: list[int]) -> pa.RecordBatch:
        texts = [None if old is None else new.decode(errors="ignore")
                 for old, new in zip(rows[text_col].to_pylist(), kept, strict=True)]
        return rows.set_column(rows.schema.get_field_index(text_col), text_col, pa.array(texts, pa.string()))

    return remove_repeats(docs, finish, T.StructType(docs.schema.fields), id_col, text_col)


def removal_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, those removed, the removed runs and a SHA-256 of what is kept."""

    def finish(rows: pa.RecordBatch, kept: list[bytes], runs: list[int]) -> pa.RecordBatch:
        sizes = np.array([len((t or "").encode()) for t in rows[text_col].to_pylist()], np.int64)
        return pa.RecordBatch.from_arrays(
            [rows[id_col], pa.array(sizes), pa.array(sizes - [len(k) for k in kept]), pa.array(runs, pa.int64()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return remove_repeats(docs.select(id_col, text_col), finish,
                          "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", id_col, text_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take up in the whole ``documents`` table."""
    return removal_report(spark.read.parquet(f"{folder}/documents.parquet"))
