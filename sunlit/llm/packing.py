"""Packing of tokenised documents into training sequences, in their given order.

Each task packs the documents of its partition, so no text is shuffled.  The
token ids are laid end to end, and dynamic programming picks the cuts between
sequences: at the ends of documents or sentences, at least total padding plus
penalties for divided documents.  A queue of ever larger costs gives each
cut's best predecessor in constant time.  Only a sentence longer than a whole
sequence is cut inside.
"""

from __future__ import annotations

import itertools
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.llm.token_ids import default_tokenizer, encoder

#: Ids laid end to end at a time; each such run closes its last sequence.
RUN_IDS = 3_000_000
#: Padding tokens that a cut is worth: between sentences, and inside one.
SENTENCE_CUT, INNER_CUT = 4.0, 256.0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """The cuts of least total cost, as indices into ``positions``.

    ``positions`` are the allowed cuts, ascending, from 0 to the end, with no
    gap over ``size``.  A sequence costs its padding up to ``size``, or nothing
    if its length is a power of two, plus the penalty of the cut that ends it.
    """
    where = np.full(int(positions[-1]) + 1, -1, np.int64)
    where[positions] = np.arange(len(positions))
    pairs = []  # cuts that end a sequence without padding, and those that start it
    for power in (1 << k for k in range(size.bit_length())):
        if power < size:
            later = np.flatnonzero(positions >= power)
            earlier = where[positions[later] - power]
            pairs.append((later[earlier >= 0], earlier[earlier >= 0]))
    later, earlier = np.concatenate([np.zeros((2, 0), np.int64), *map(np.stack, pairs)], axis=1)
    order = np.argsort(later, kind="stable")
    unpadded, used = earlier[order].tolist(), 0
    stops = np.searchsorted(later[order], np.arange(len(positions)), side="right").tolist()
    at = positions.tolist()
    cost, back = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0, 0)])  # cost plus position of cuts in reach, ascending; their numbers and positions
    for j, (p, penalty, stop) in enumerate(zip(at, penalties.tolist(), stops, strict=True)):
        if not j:
            continue
        value, i, start = queue[0]
        while start < p - size:
            queue.popleft()
            value, i, start = queue[0]
        best = value + size - p
        while used < stop:
            other = unpadded[used]
            used += 1
            if cost[other] < best:
                best, i = cost[other], other
        best += penalty
        cost[j], back[j] = best, i
        value = best + p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j, p))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return np.array(cuts[::-1])


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray,
                 size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where sequences may end, and the penalty of each."""
    sentence = np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1
    kind = np.full(len(ids) + 1, np.inf)
    kind[sentence] = SENTENCE_CUT
    kind[0] = kind[doc_ends] = 0.0
    positions = np.flatnonzero(kind < np.inf)
    for i in np.flatnonzero(np.diff(positions) > size):
        inner = np.arange(positions[i] + size, positions[i + 1], size)
        kind[inner] = INNER_CUT
    positions = np.flatnonzero(kind < np.inf)
    return positions, kind[positions]


def pack_run(names: list, docs: list[np.ndarray], ends_sentence: np.ndarray, size: int,
             first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one run of documents, and the number of sequences that it fills."""
    ids = np.concatenate(docs)
    lengths = np.array([len(d) for d in docs], np.int64)
    doc_ends = np.cumsum(lengths)
    positions, penalties = allowed_cuts(ids, doc_ends, ends_sentence, size)
    cuts = positions[choose_cuts(positions, penalties, size)]
    ends = np.union1d(doc_ends, cuts[1:])
    starts = np.concatenate([[0], ends[:-1]])
    doc = np.searchsorted(doc_ends, starts, side="right")
    sequence = np.searchsorted(cuts, starts, side="right") - 1
    raw = memoryview(ids.astype("<u4").tobytes())
    pieces = pa.RecordBatch.from_pydict({
        "doc_id": pa.array(names, pa.int64()).take(pa.array(doc)),
        "start": starts - (doc_ends - lengths)[doc],
        "length": ends - starts,
        "ids_crc32": [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)],
        "doc_tokens": lengths[doc],
        "sequence_id": first_sequence + sequence,
        "offset": starts - cuts[sequence],
    })
    return pieces, len(cuts) - 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's token ids, then ``end_id``, into sequences of at most ``size``.

    One row per piece: a run of one document's ids in one sequence.  A null
    text is one piece with only the end id; null and repeated ids are packed
    like any other; an empty table gives no pieces.  Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sequence = encoder(tokenizer), TaskContext.get().partitionId() << 33
        names, waiting, held = [], [], 0
        for batch in batches:
            keys, encoded = batch.column(0).to_pylist(), model.encode_each(batch.column(1))
            for at in range(0, len(keys), 500):
                names += keys[at:at + 500]
                new = [np.append(x, np.uint32(end_id)) for x in itertools.islice(encoded, 500)]
                waiting += new
                held += sum(map(len, new))
                if held >= RUN_IDS:
                    pieces, filled = pack_run(names, waiting, model.ends_sentence, size, sequence)
                    yield pieces
                    names, waiting, held, sequence = [], [], 0, sequence + filled
        if names:
            yield pack_run(names, waiting, model.ends_sentence, size, sequence)[0]

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None,
                     end_id: int = 2) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of at most 4096 ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          tokenizer or default_tokenizer(), end_id)
