"""Benchmark decontamination: short test items found inside long documents.

Items and documents are compared by their shingles of five words.  Items are
partitioned by size, and each partition keeps as many of an item's smallest
hashes as its largest item needs: a document that contains enough of an item
must hold at least ``HITS`` of those, however long it is, so the sketches miss
nothing.  Pairs with enough hits are verified by exact shingle containment.

Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.session import checkpoint_root

SHINGLE = 5
#: Kept hashes that a document must hold at least, unless the item has fewer shingles.
HITS = 4
#: Counted rows up to which a side of a join is sent to every task instead of shuffled.
BROADCAST_ROWS = 20_000
#: Scripts that put no spaces between words; each of their characters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Keeps a product that is a whole number from being rounded past it.
ROUNDING = 1e-9


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; single characters of scripts without spaces."""
    # Looking up scripts is slow, so texts without any character from the first of them on are left out.
    spaced = F.when(text.rlike(r"[\x{E00}-\x{10FFFF}]"), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(F.coalesce(spaced, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def sent_if_small(side: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(side) if n_rows <= BROADCAST_ROWS else side


def _over_shingles(words_col: str, combine) -> Column:
    count = F.size(words_col) - SHINGLE
    return F.when(count >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(count, F.lit(0))),
        lambda i: combine(*(F.get(words_col, i + k) for k in range(SHINGLE))))).otherwise(F.array())


def shingle_hashes(docs: DataFrame) -> DataFrame:
    """One row per shingle of each document, as generated code: columns doc_id and hash."""
    held = docs.select("doc_id", words(F.col("text")).alias("words"))
    rest = [F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(SHINGLE)]
    rows = held.select("doc_id", F.inline(F.arrays_zip(*rest)).alias(*(f"w{k}" for k in range(SHINGLE))))
    return (rows.where(F.col(f"w{SHINGLE - 1}").isNotNull())
            .select("doc_id", F.xxhash64(*(f"w{k}" for k in range(SHINGLE))).alias("hash")))


def sketch_items(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest shingle hashes of each item, and how many of them a document that contains it must hold."""
    hashed = items.select("item_id", F.array_sort(F.array_distinct(_over_shingles("words", F.xxhash64))).alias("hashes"))
    hashed = hashed.checkpoint().where("size(hashes) > 0")
    size = F.size("hashes")
    largest = F.pow(F.lit(2.0), F.length(F.bin(size))) - 1  # a partition holds the sizes of equal binary length
    kept = F.least(size, (F.floor((1 - threshold) * largest + ROUNDING) + HITS).cast("int"))
    may_lack = size - F.ceil(threshold * size - ROUNDING)
    return hashed.select("item_id", (kept - may_lack).alias("needed"), F.explode(F.slice("hashes", F.lit(1), kept)).alias("hash"))


def find_contained(docs: DataFrame, items: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
                   text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs (doc_id, item_id, containment) where a document holds enough of an item's shingles.

    ``containment`` is the share of the item's distinct shingles that occur in
    the document.  Items of fewer than five words, null texts among them, have
    no shingles and are never found: such short phrases occur in any text.  Rows that repeat an id count as versions
    of one document or item, and the best pair of versions counts; null ids are
    treated like any id.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), words(F.col(item_text)).alias("words")).distinct().checkpoint()
    sketches = sketch_items(items, threshold).checkpoint()
    n_rows, largest = sketches.agg(F.count(F.lit(1)), F.max("hash")).first()

    hits = (shingle_hashes(docs).where(F.col("hash") <= F.lit(largest))
            .join(sent_if_small(sketches, n_rows), "hash").groupBy("doc_id", "item_id")
            .agg(F.count_distinct("hash").alias("found"), F.min("needed").alias("needed")))
    candidates = (hits.where("found >= needed")
                  .select(F.col("doc_id").alias("candidate"), F.col("item_id").alias("item")).checkpoint())

    text = lambda *w: F.concat_ws(" ", *w)
    wanted = items.select("item_id", F.array_distinct(_over_shingles("words", text)).alias("wanted"))
    wanted = (candidates.join(sent_if_small(wanted, n_rows), F.col("item").eqNullSafe(F.col("item_id")))
              .groupBy("candidate").agg(F.collect_list(F.struct("item_id", "wanted")).alias("items")))
    checked = (docs.join(sent_if_small(wanted, candidates.count()), F.col("doc_id").eqNullSafe(F.col("candidate")))
               .select("doc_id", "items", words(F.col("text")).alias("words"))
               .select("doc_id", "items", F.array_distinct(_over_shingles("words", text)).alias("present"))
               .select("doc_id", "present", F.explode("items").alias("item")))
    share = F.size(F.array_intersect("item.wanted", "present")) / F.size("item.wanted")
    return (checked.select("doc_id", F.col("item.item_id").alias("item_id"), share.alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in the whole ``documents`` table."""
    return find_contained(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
