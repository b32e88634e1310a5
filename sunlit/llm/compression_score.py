"""Language-model scores by prediction by partial matching.

The ``ORDER`` bytes before each byte of the running text, across words, are its
context and predict it.  A byte that the longest known context has not seen
costs an escape to the next shorter one, where the bytes already ruled out are
excluded.  Half an occurrence of every byte that a context has seen is set
aside for the escape.

The model is never in one place.  A context and its next byte make one number,
the code, with the nearest byte of the context on top, so that in the order of
codes everything about a context lies together, as do the contexts that end
like it.  Blocks send their distinct codes to the task for that range, which
adds up the counts, scores each code and replies.  A context that lies across
the edge of a range is added up for the ranges that it reaches into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sunlit.llm.blocks import (SENT, by_bucket, each_block, pack, read_block, sent_frames, sent_rows, total_by_key, unpack,
                               unpack_keys, unpack_replies, with_replies, write_blocks)
from sunlit.llm.language import fold
from sunlit.session import new_work_dir

#: Longest context in bytes.
ORDER = 6
#: Ends a text; white space, so never part of a word.
END = b"\n"
#: Comes before every text, as if another had just ended.
START = END * ORDER + b" "
#: Added to every token count of the base score.
ADDED = 0.1
#: Texts of a block whose codes are in memory at a time, and codes of each block that set the ranges.
ROWS, SAMPLE = 200, 256
#: Ranges of codes for each block, so that a task holds few enough codes of the whole corpus.
RANGES = 4

SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


class _Numbered(dict):
    """Numbers for tokens in order of first sight."""

    def __missing__(self, token):
        self[token] = number = len(self)
        return number


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


def text_codes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The code of each byte of the texts, whose tokens are each followed by a space, and where each text begins.

    From the top, a code has the six bytes before a byte, the nearest first, a
    zero and the byte itself.
    """
    parts = [b"".join((START, b" ".join(text), b" ")) for text in texts]
    raw = np.frombuffer(b"".join(parts), np.uint8)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    eight = np.ndarray(len(raw) - len(START), "<u8", raw, strides=(1,))
    codes = eight >> np.uint64(8) << np.uint64(16) | eight >> np.uint64(56)
    inside = np.ones(len(codes), bool)
    inside[ends[:-1, None] - np.arange(1, len(START) + 1)] = False
    return codes[inside], np.append(0, ends[:-1] - len(START) * np.arange(1, len(parts)))


def cut(codes: np.ndarray, depth: int) -> np.ndarray:
    """The codes with only the nearest ``depth`` bytes of their contexts."""
    return codes & np.uint64((1 << 64) - (1 << 64 - 8 * depth) | 0xFF)


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order and the sums of their counts; empties the list to save memory."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    codes, counts = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    parts.clear()
    order = np.argsort(codes, kind="stable")  # quick, as each part is in order already
    codes = codes[order]
    counts = counts[order]
    del order
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def count_codes(texts: list[list[bytes]], weight: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of the texts in order, each occurrence counted as ``weight``."""
    codes, n = np.unique(text_codes(texts)[0], return_counts=True)
    return codes, n.astype(np.uint32) * np.uint32(weight)


def range_edges(blocks: DataFrame, n_ranges: int) -> np.ndarray:
    """Codes that split the blocks' distinct codes into about equal ranges, by the first texts of each block.

    No context of full length lies across an edge.
    """

    def sample(block: str) -> Iterator[pd.DataFrame]:
        for batch in read_block(block, ["text"], ROWS // 2):
            codes, _ = count_codes([tokens(t) for t in batch.column(0).to_pylist()], 1)
            yield pd.DataFrame({"codes": [pack(codes[np.linspace(0, len(codes) - 1, SAMPLE).astype(int)])]})
            return

    found = [unpack(r["codes"]) for r in each_block(blocks, sample, "codes binary").toLocalIterator()]
    codes = np.sort(np.concatenate([np.zeros(1, np.uint64), *found]))
    edges = codes[np.arange(1, n_ranges) * len(codes) // n_ranges]
    return np.unique(edges >> np.uint64(16) << np.uint64(16))


def count_across(codes: np.ndarray, counts: np.ndarray, edges: list[np.uint64]) -> tuple[np.ndarray, np.ndarray]:
    """Cut codes and counts of the contexts that hold an edge, with the context's length in place of the zero."""
    found, sums = [], []
    for depth in range(ORDER):
        for context in {int(cut(edge, depth)) >> 8 << 8 for edge in edges}:
            here = cut(codes, depth) >> np.uint64(8) == np.uint64(context >> 8)
            n = np.bincount((codes[here] & np.uint64(0xFF)).astype(np.int64), counts[here], 256)
            seen = np.flatnonzero(n)
            found.append(seen.astype(np.uint64) | np.uint64(context | depth << 8))
            sums.append(n[seen])
    return np.concatenate(found), np.concatenate(sums)


def score_codes(codes: np.ndarray, counts: np.ndarray, across: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of each code's byte after its context.

    ``codes`` are all distinct codes of a range in order, ``counts`` how often
    each was learnt, and ``across`` the same for the contexts that other ranges
    share, from ``count_across``.
    """
    result, left, place = np.zeros(len(codes)), np.ones(len(codes), bool), np.arange(len(codes))
    ruled_count, ruled_kinds = np.zeros(len(codes)), np.zeros(len(codes))
    lengths = across[0] >> np.uint64(8) & np.uint64(0xFF)
    for depth in range(ORDER, -1, -1):
        shorter, shorter_counts, at = codes[:0], np.zeros(1), np.zeros(len(codes), np.int64)
        if depth:
            shared = lengths == depth - 1
            shorter, at = np.unique(np.concatenate([cut(codes, depth - 1), cut(across[0][shared], depth - 1)]),
                                    return_inverse=True)
            at, others = at[:len(codes)], at[len(codes):]
            shorter_counts = np.bincount(at, counts, len(shorter))
            shorter_counts[others] = across[1][shared]
        context = codes >> np.uint64(8)
        new = np.append(True, context[1:] != context[:-1])[:len(codes)]
        first, context = np.flatnonzero(new), np.cumsum(new) - 1
        if not len(first):
            return result
        totals, kinds = np.add.reduceat(counts, first), np.add.reduceat((counts > 0).astype(float), first)
        excluded = np.add.reduceat(np.where(counts > 0, shorter_counts[at], 0), first)
        here = np.flatnonzero(left & (totals[context[place]] > 0))
        own, mine = counts[place[here]], context[place[here]]
        total, n_new = totals[mine] - ruled_count[here], kinds[mine] - ruled_kinds[here]
        seen = own > 0
        result[here[seen]] += np.log10((own[seen] - 0.5) / total[seen])
        left[here[seen]] = False
        escaped = ~seen & (n_new > 0)  # with every byte ruled out, the escape is certain
        result[here[escaped]] += np.log10(n_new[escaped] / 2 / total[escaped])
        ruled_count[here], ruled_kinds[here] = excluded[mine], kinds[mine]
        codes, counts, place = shorter, shorter_counts, at[place]
    result[left] -= np.log10(256 - ruled_kinds[left])
    return result


def score_texts(texts: list[list[bytes]], codes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Sum of the scores of each text's codes, all of which are among the sorted ``codes``."""
    wanted, begins = text_codes(texts)
    order = np.argsort(wanted)
    found = np.empty(len(wanted))
    found[order] = scores[np.searchsorted(codes, wanted[order])]
    return np.add.reduceat(found, begins)


def sorted_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash keys of distinct words in ascending order, and the words' order."""
    keys = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def score_documents(docs: DataFrame, trains, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learnt from the documents where ``trains`` holds.

    ``base_score`` is that of single token counts, ``score`` the contexts'.  Words
    are known apart by 64-bit hashes.  A null text has only its end token.
    Null and repeated ids are scored like any other.  Without training
    documents no token is known and every byte is equally likely.  Other
    columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "scores")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(trains, F.lit(False)).alias("trains"))
    blocks, n_blocks = write_blocks(rows, f"{folder}/blocks")
    edges = range_edges(blocks, RANGES * n_blocks)

    def count(block: str) -> Iterator[pd.DataFrame]:
        numbered, counts, parts = _Numbered(), np.zeros(0, np.int64), []
        for batch in read_block(block, ["text", "trains"], ROWS):
            found, texts = [], ([], [])
            for text, learns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = tokens(text)
                texts[learns].append(words)
                numbers = [numbered[t] for t in words]
                if learns:
                    found += numbers
            counts = np.pad(counts, (0, len(numbered) - len(counts)))
            counts += np.bincount(np.array(found, np.int64), minlength=len(counts))
            parts += [count_codes(t, learns) for learns, t in enumerate(texts)]
            del texts, found
            if sum(len(c) for c, _ in parts[1:]) > len(parts[0][0]) // 2 + (1 << 20):
                parts = [merge(parts)]
        if numbered:
            keys, order = sorted_keys(list(numbered))
            yield sent_rows(block, keys, counts[order], n_blocks).assign(kind="word")
            del numbered, keys, order, counts
            for frame in sent_frames(block, *merge(parts), edges):
                yield frame.assign(kind="code")

    each_block(blocks, count, f"{SENT}, kind string").write.partitionBy("kind").parquet(f"{folder}/counts")
    sent = spark.read.schema(f"{SENT}, kind string").parquet(f"{folder}/counts")
    words, codes = (sent.where(F.col("kind") == kind).drop("kind") for kind in ("word", "code"))
    total_by_key(words, n_blocks).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    n_distinct = totals.groupBy("bucket").agg(F.first("n_keys").alias("n")).agg(F.sum("n")).first()[0] or 0
    n_tokens = score_ranges(codes, RANGES * n_blocks, edges, folder)
    replies = with_replies(with_replies(blocks, n_blocks, totals, "totals"), n_blocks, codes, "keys")

    def score(block: str, replies, keys, scores) -> Iterator[pd.DataFrame]:
        numbered, held = _Numbered(), []
        n_codes = [len(k) // 8 for k in keys] if keys is not None else []
        codes, found, end = np.empty(sum(n_codes), np.uint64), np.empty(sum(n_codes), np.float32), 0
        for i, n in enumerate(n_codes):
            codes[end:end + n], found[end:end + n] = unpack_keys(keys[i]), unpack(scores[i], 4).view(np.float32)
            end += n
        scores = found
        del keys
        for batch in read_block(block, rows=ROWS):
            ids, texts, learns = (c.to_pylist() for c in batch.columns)
            texts = [tokens(t) for t in texts]
            for key, words, learnt, model in zip(ids, texts, learns, score_texts(texts, codes, scores), strict=True):
                held.append((key, not learnt, np.fromiter(map(numbered.__getitem__, words), np.int32, len(words)), model))
        if not held:
            return
        _, order = sorted_keys(list(numbered))
        counts = np.zeros(len(numbered))
        counts[order] = unpack_replies(replies)
        base = np.log10((counts + ADDED) / (n_tokens + ADDED * (n_distinct + 1)))
        yield pd.DataFrame(
            [(key, out, len(at), int((counts[at] > 0).sum()), n_tokens, base[at].sum(), model)
             for key, out, at, model in held],
            columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        ).astype({"doc_id": "Int64"})

    return each_block(with_replies(replies, n_blocks, spark.read.parquet(f"{folder}/scores"), "scores"), score, SCORES)


def score_ranges(sent: DataFrame, n_ranges: int, edges: np.ndarray, folder: str) -> int:
    """Write each block's scores in the order of its codes, as ``scores``; returns the number of tokens learnt from."""
    spark, lowest = sent.sparkSession, [np.uint64(0), *edges]

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        bucket = int(frame["bucket"].iloc[0])
        codes, counts = merge([(unpack_keys(k), unpack(n)) for k, n in zip(frame["keys"], frame["numbers"], strict=True)])
        found, sums = count_across(codes, counts, lowest[bucket:bucket + 2])
        return pd.DataFrame({"bucket": bucket, "code": found.view(np.int64), "n": sums.astype(np.int64)})

    by_bucket(sent, n_ranges).applyInPandas(count, "bucket long, code long, n long").write.parquet(f"{folder}/across")
    across = spark.read.schema("bucket long, code long, n long").parquet(f"{folder}/across")
    context = F.col("code").bitwiseAND(F.lit(~0xFF)).alias("context")
    totals = across.groupBy("code").agg(F.sum("n").alias("n"))
    # A range needs the few contexts that hold its edges, with all bytes that any range has seen after them.
    needed = across.select("bucket", context).distinct().join(totals.select(context, "code", "n"), "context").drop("context")

    def reply(frame: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(k) for k in frame["keys"]]
        codes, counts = merge(list(zip(keys, map(unpack, frame["numbers"]), strict=True)))
        shared = shared.sort_values("code")
        across = shared["code"].to_numpy(np.int64).view(np.uint64), shared["n"].to_numpy(float)
        scores = score_codes(codes, counts.astype(float), across)
        scores = scores.astype(np.float32).view(np.uint32)
        return pd.DataFrame({"block": frame["block"], "bucket": frame["bucket"],
                             "scores": [pack(scores[np.searchsorted(codes, k)], 4) for k in keys]})

    (by_bucket(sent, n_ranges).cogroup(by_bucket(needed, n_ranges))
     .applyInPandas(reply, "block string, bucket long, scores binary").write.parquet(f"{folder}/scores"))
    # Each token is followed by a space, which occurs nowhere else.
    found = totals.where(F.col("code") == ord(" ")).first()
    return int(found["n"]) if found else 0


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table; a tenth of the documents is held out from training."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), fold("doc_id", 10) != 0)
