"""Ranked lexical search: the best documents for each item, by exact whole-number scores.

The documents are indexed in segments, each a row with its inverted lists.  A
segment is searched for an item in two ways at once.  The lists of rare terms
are summed term at a time into one sorted list of documents and scores.  That
list and the long lists of frequent terms are then read document at a time:
lists whose highest scores together cannot lift a document among the best are
not read through, but only looked up for documents that other lists bring up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunlit.llm.blocks import read_file
from sunlit.session import new_work_dir

#: Bytes of text in a segment, if no single text is longer.
SEGMENT_BYTES = 16 << 20
#: A term is rare in a segment if at most one in so many of its documents has it.
RARE = 16
#: Documents of a segment read at a time, and items searched at a time.
WINDOW, ITEMS = 1024, 500
#: Weights of a term's repetition, of a document's length in tenths, and of an average length, in hundredths.
SATURATION, LENGTH_SHARE = 12, 25
#: Documents without an id come last.
NO_ID = 2**63 - 1

#: ASCII letters in lower case, digits and all other bytes above ASCII stay; the rest ends a term.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX = ("ids binary, lengths binary, terms binary, starts binary, places binary, counts binary, "
         "n_docs long, n_terms long")


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


class _Numbered(dict):
    """Numbers for terms in order of first sight."""

    def __missing__(self, term):
        self[term] = number = len(self)
        return number


def index_segment(ids: list[int], texts: list[np.ndarray], numbered: dict[bytes, int]) -> dict:
    """A row of the index from each document's term numbers."""
    vocabulary = sorted(numbered)
    rank = np.empty(len(vocabulary), np.int64)
    rank[[numbered[t] for t in vocabulary]] = np.arange(len(vocabulary))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    places = np.repeat(np.arange(len(texts)), lengths)
    found, counts = np.unique(rank[np.concatenate(texts)] * len(texts) + places, return_counts=True)
    term, place = np.divmod(found, len(texts))
    return {"ids": np.array(ids, np.int64).tobytes(), "lengths": lengths.tobytes(), "terms": b" ".join(vocabulary),
            "starts": np.searchsorted(term, np.arange(len(vocabulary) + 1)).astype(np.int64).tobytes(),
            "places": place.astype(np.int32).tobytes(), "counts": counts.astype(np.int32).tobytes(),
            "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum())}


def build_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents' inverted lists, one row per segment."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, numbered, size = [], [], _Numbered(), 0
        schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.binary()) for c in INDEX.split(", ")])
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                found = terms(text.as_py())
                ids.append(NO_ID if key.as_py() is None else key.as_py())
                texts.append(np.fromiter(map(numbered.__getitem__, found), np.int32, len(found)))
                size += sum(map(len, found))
                if size >= SEGMENT_BYTES:
                    yield pa.RecordBatch.from_pylist([index_segment(ids, texts, numbered)], schema)
                    ids, texts, numbered, size = [], [], _Numbered(), 0
        if ids:
            yield pa.RecordBatch.from_pylist([index_segment(ids, texts, numbered)], schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(index, INDEX)


def document_counts(index: DataFrame) -> DataFrame:
    """Per segment and term, the documents that have the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, starts in zip(batch["terms"], batch["starts"], strict=True):
                names = found.as_py().split()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.binary()), pa.array(np.diff(np.frombuffer(starts.as_py(), np.int64)))], ["term", "n"])

    return index.select("terms", "starts").mapInArrow(count, "term binary, n long")


@dataclass
class Postings:
    """Documents of a segment, by their places in it, with their scores and the highest of those."""

    places: np.ndarray
    scores: np.ndarray
    most: int


def add_up(lists: list[Postings]) -> Postings:
    """One list with the sums of several, a term at a time."""
    places = np.concatenate([p.places for p in lists])
    order = np.argsort(places, kind="stable")
    places, scores = places[order], np.concatenate([p.scores for p in lists])[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    sums = np.add.reduceat(scores, first)
    return Postings(places[first], sums, int(sums.max()))


def best_places(lists: list[Postings], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents, equal scores by id, with skipping over the long lists.

    All ties with the last place are kept until the end, and only documents that
    are sure to score less are skipped.
    """
    rare = [p for p in lists if len(p.places) * RARE <= len(ids)]
    lists = [p for p in lists if len(p.places) * RARE > len(ids)] + ([add_up(rare)] if rare else [])
    lists.sort(key=lambda p: p.most)
    below = np.cumsum([p.most for p in lists])  # what a list and those before it can add at most
    places, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for start in range(0, len(ids), WINDOW):
        read = int(np.searchsorted(below, least))  # lists from here on must be read through
        if read == len(lists):
            break
        sums = np.zeros(min(WINDOW, len(ids) - start), np.int64)
        for p in lists[read:]:
            a, b = np.searchsorted(p.places, [start, start + len(sums)])
            sums[p.places[a:b] - start] += p.scores[a:b]
        found = np.flatnonzero(sums)
        sums, found = sums[found], found + start
        for i in range(read - 1, -1, -1):
            reachable = sums + below[i] >= least
            sums, found = sums[reachable], found[reachable]
            p = lists[i]
            at = np.minimum(np.searchsorted(p.places, found), len(p.places) - 1)
            sums = sums + np.where(p.places[at] == found, p.scores[at], 0)
        places, scores = np.append(places, found), np.append(scores, sums)
        order = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[order], scores[order]
        least = int(scores[-1]) if len(scores) == k else 1
    return places[scores > 0], scores[scores > 0]


class Segment:
    """A row of the index, ready to be searched."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        self.numbers = {term: i for i, term in enumerate(row["terms"].split())}
        self.ids, lengths, self.starts = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "starts"))
        self.places, self.counts = (np.frombuffer(row[c], np.int32) for c in ("places", "counts"))
        distinct, at = np.unique(lengths, return_inverse=True)
        # Python's numbers do not overflow, whatever the number of documents.
        self.length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // max(1, n_terms) for n in distinct.tolist()],
                               np.int64)[at]
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, term: bytes, weight: int) -> Postings:
        if term not in self.known:
            part = slice(*self.starts[self.numbers[term]:self.numbers[term] + 2])
            places, counts = self.places[part].astype(np.int64), self.counts[part].astype(np.int64)
            self.known[term] = places, 10**9 * counts // (1000 * counts + SATURATION * self.length[places])
        places, shares = self.known[term]
        return Postings(places, weight * shares, weight * int(shares.max()))

    def search(self, wanted: list[tuple[bytes, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for weighted terms."""
        lists = [self.postings(term, weight) for term, weight in wanted if weight and term in self.numbers]
        if not lists:
            return self.ids[:0], self.ids[:0]
        places, scores = best_places(lists, self.ids, k)
        return self.ids[places], scores


def weigh_items(items: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Per item (columns item and text), its distinct terms that documents have, with their weights times their repeats."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, term) for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                     for term in terms(text)]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()),
                                              pa.array([t for _, t in found], pa.binary())], ["item", "term"])

    asked = items.select("item", "text").mapInArrow(split, "item long, term binary").groupBy("item", "term").count()
    having = (document_counts(index).join(asked.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(F.sum("n").alias("n")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("n") + 1))).cast("long")
    return (asked.join(having, "term").groupBy("item")
            .agg(F.collect_list("term").alias("terms"), F.collect_list(weight * F.col("count")).alias("weights")))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id") -> DataFrame:
    """The k best documents for each item, all if fewer score above zero: item_id, rank, doc_id and score.

    Each row of ``items`` is an item of its own, if rows repeat an id.  Items
    and documents without terms, null among them, are in no result.  Documents
    that repeat an id are ranked one by one; those without an id come last among
    equal scores.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "search")
    build_index(docs, id_col, text_col).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    n_docs, n_terms = (int(n or 0) for n in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    (items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"),
                  F.col(text_col).alias("text")).write.parquet(f"{folder}/items"))
    named = spark.read.parquet(f"{folder}/items")
    weigh_items(named, index, n_docs).write.parquet(f"{folder}/weighed")
    # Every task reads the items from these files, a few at a time, however many there are.
    paths = spark.read.schema("item long").parquet(f"{folder}/weighed").inputFiles()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            segment = Segment(row, n_docs, n_terms)
            for rows in (rows for path in paths for rows in read_file(path, rows=ITEMS)):
                found = [(item, *segment.search(list(zip(asked, weights, strict=True)), k))
                         for item, asked, weights in zip(*(c.to_pylist() for c in rows.columns), strict=True)]
                ids, scores = (np.concatenate([f[i] for f in found] or [segment.ids[:0]]) for i in (1, 2))
                item = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    found = index.mapInArrow(search, "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(named.select("item", "item_id"), "item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each item of the ``benchmark`` table."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
