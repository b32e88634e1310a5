"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Fingerprints are searched by a generalised pigeonhole rule.  The 64 bits are
grouped into parts, correlated bits together, and each part gets a distance of
its own: if the parts' distances add up to the wanted distance minus the
number of parts plus one, two fingerprints in reach of each other are within
the distance of at least one part.  Dynamic programming picks the distances,
and the number of parts, with the fewest estimated candidates.

Equal fingerprints are searched once.  Parts of the bits that very many
fingerprints share are not compared pair by pair: their fingerprints meet at
common neighbours, which finds the same links in linear work.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sunlit.llm.components import connected_components
from sunlit.session import new_work_dir

BITS = 64
#: Numbers of parts that are considered.
PART_COUNTS = (2, 3)
#: Fingerprints with equal bits in a part that are still compared pair by pair.
PAIRWISE_LIMIT = 32
#: Shingles hashed at a time.
CHUNK = 1 << 16


def simhash(text: str | None, width: int, seed: int = 42) -> int:
    """Fingerprint of a text's word shingles; zero without words.

    A-Z count as lower case.  A bit is set if it is in over half the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in spans), "<u8", n)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        pieces = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(pieces, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(compute, "id long, fp long"))


def group_bits(nodes: DataFrame) -> dict[int, list[list[int]]]:
    """For each number of parts, the bits of each part, correlated bits together."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for frame in frames:
            raw = frame["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    cells = nodes.mapInPandas(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    both = np.zeros((BITS + 1) ** 2)
    both[cells["cell"]] = cells["n"]
    both = both.reshape(BITS + 1, -1) / max(1.0, both[-1])
    mean = both[-1, :BITS]
    spread = np.sqrt(np.clip(mean * (1 - mean), 1e-9, None))
    related = np.abs(both[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread)
    layouts = {}
    for parts in PART_COUNTS:
        left, layout = list(range(BITS)), []
        for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
            part = [left.pop(0)]
            while len(part) < size:
                part.append(left.pop(int(np.argmax(related[np.ix_(left, part)].sum(axis=1)))))
            layout.append(sorted(part))
        layouts[parts] = layout
    return layouts


def part_mask(bits: list[int]) -> int:
    """The part's bits as a signed 64-bit mask."""
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def allocate_distances(pairs: list[float], widths: list[int], n: float, distance: int) -> tuple[float, list[int]]:
    """Distances of the parts with the least estimated work, and that work.

    ``pairs`` estimates each part's pairs with equal bits.  A distance of -1
    leaves a part out; distance t costs a probe, and as many candidates, for
    each way to change up to t of the part's bits.
    """
    best = {0: (0.0, [])}
    for equal, width in zip(pairs, widths, strict=True):
        step: dict[int, tuple[float, list[int]]] = {}
        for (total, (cost, chosen)), t in itertools.product(best.items(), range(-1, distance + 1)):
            more = cost + sum(math.comb(width, k) for k in range(t + 1)) * (equal + n)
            if total + t not in step or more < step[total + t][0]:
                step[total + t] = more, [*chosen, t]
        best = step
    return best[distance - len(pairs) + 1]


def choose_parts(nodes: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts to search, each with its bits and its distance."""
    layouts = group_bits(nodes)
    masks = {(m, i): part_mask(bits) for m, layout in layouts.items() for i, bits in enumerate(layout)}
    keys = F.explode(F.array(*(F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"),
                                        F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
                               for (m, i), mask in masks.items())))
    sums = {(r["m"], r["i"]): (float(r["pairs"]), float(r["n"])) for r in
            nodes.select(keys.alias("k")).groupBy("k").count()
            .groupBy("k.m", "k.i").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"),
                                       F.sum("count").alias("n")).collect()}
    options = []
    for m, layout in layouts.items():
        found = [sums.get((m, i), (0.0, 0.0)) for i in range(m)]
        cost, chosen = allocate_distances([p for p, _ in found], [len(b) for b in layout], found[0][1], distance)
        options.append((cost, m, [(bits, t) for bits, t in zip(layout, chosen, strict=True) if t >= 0]))
    return min(options)[2]


def changed(value: Column, bits: list[int], distance: int) -> Column:
    """Array of the value with every choice of up to ``distance`` of the bits flipped."""
    flips = [part_mask(list(c)) if c else 0 for k in range(distance + 1) for c in itertools.combinations(bits, k)]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: value.bitwiseXOR(flip))


def link_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` (1 or 2) of each other."""
    if distance not in (1, 2):
        raise ValueError("fingerprints are linked at a distance of 1 or 2 bits")
    plain, probes = [], []
    for part, (bits, t) in enumerate(choose_parts(nodes, distance)):
        own = F.col("fp").bitwiseAND(F.lit(part_mask(bits)))
        plain.append(nodes.select(F.lit(part).alias("part"), own.alias("key"), F.col("fp").alias("b")))
        probes.append(nodes.select(F.lit(part).alias("part"), F.explode(changed(own, bits, t)).alias("key"),
                                   F.col("fp").alias("a")))
    plain, probes = (functools.reduce(DataFrame.unionByName, rows) for rows in (plain, probes))
    sizes = plain.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n"))
    # Only one side of a pair changes its bits, so a part never pairs fingerprints beyond its distance.
    pairs = (probes.join(plain.join(sizes.where(F.col("n") <= PAIRWISE_LIMIT), ["part", "key"]), ["part", "key"])
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b"))
    # A probe may leave all bits as they are, so this includes the crowd itself.
    many = (probes.join(sizes.where(F.col("n") > PAIRWISE_LIMIT), ["part", "key"], "left_semi")
            .select(F.col("a").alias("fp")).distinct())
    if distance == 2:  # within two bits of each other: one bit from a common neighbour
        meeting = F.explode(changed(F.col("fp"), list(range(BITS)), 1))
    else:  # equal but for one known bit
        meeting = F.explode(F.array(*(F.struct(F.lit(b).alias("bit"), F.col("fp").bitwiseAND(
            F.lit(~part_mask([b]))).alias("rest")) for b in range(BITS))))
    # A meeting point has at most 65 fingerprints around it.
    met = many.select(meeting.alias("at"), "fp").groupBy("at").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return pairs.unionByName(met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint in hex and the smallest id among its near-duplicates.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits, and near-duplicates are all that links connect.  Texts without words,
    null among them, have fingerprint zero and are linked like any other.  Rows
    with a null id are linked too but name a component only if it has no other
    id; repeated rows stay.  Other columns are ignored.
    """
    folder = new_work_dir(docs.sparkSession, "simhash")
    fingerprints(docs, width, id_col, text_col).write.parquet(f"{folder}/fingerprints")
    found = docs.sparkSession.read.parquet(f"{folder}/fingerprints")
    nodes = found.groupBy("fp").agg(F.min("id").alias("first"))
    joined = connected_components(link_fingerprints(nodes.select("fp"), distance))
    nodes = (nodes.join(joined, F.col("fp") == F.col("node"), "left")
             .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    names = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    return (found.join(nodes.join(names, "component").select("fp", "component_id"), "fp")
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
