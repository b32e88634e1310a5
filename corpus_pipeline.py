"""Corpus preparation: from the documents table to packed training sequences.

Each stage reads what the one before it wrote as Parquet.  All stages but the
last return the columns of the documents, with fewer rows or shorter texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.llm.decontamination import find_contained, sent_if_small
from sunlit.llm.language import UNKNOWN, labelled_texts, predict, train
from sunlit.llm.packing import pack_documents
from sunlit.llm.passages import without_repeats
from sunlit.llm.simhash import near_duplicates
from sunlit.llm.token_ids import default_tokenizer
from sunlit.session import new_work_dir

#: A language probability below this says that the text is in none of the languages.
LEAST_PROBABILITY = 0.3
#: Ends each document in the packed sequences.
END_ID = 2


def with_own_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents, written with a key for each row, as ids may be null or repeat: columns key and row."""
    folder = f"{new_work_dir(spark, 'keyed')}/rows"
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(folder)
    return spark.read.parquet(folder)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a likely language.

    Where no document has a label to learn from, no language can be told, and
    only documents without letters are dropped.  Null texts have none.
    """
    model = train(labelled_texts(docs))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = predict(docs.select(F.struct("*").alias("row"), "text"), model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_PROBABILITY)).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates, whatever the ids.

    Texts without words, null among them, are one group.
    """
    keyed = with_own_keys(spark, docs)
    found = near_duplicates(keyed.select("key", "row.text"), id_col="key")
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(first, "key", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that documents with smaller ids have too.

    Every document stays.  Documents without an id come last, and those with
    equal ids keep what only they share.
    """
    shorter = without_repeats(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; a null or empty text contains none."""
    keyed = with_own_keys(spark, docs)
    found = find_contained(keyed.select("key", "row.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="key")
    found = found.select(F.col("doc_id").alias("key")).distinct().checkpoint()
    return keyed.join(sent_if_small(found, found.count()), "key", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences; one row per piece."""
    return pack_documents(docs, default_tokenizer(), END_ID)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
