"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams of 1 to ``LONGEST`` characters.
Document frequencies come from every training document; the regression itself
is fitted on a bounded sample per language by follow-the-regularised-leader
with elastic-net penalties, and a temperature fitted on further documents
calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest n-gram in characters, and hashed features.
LONGEST, FEATURES = 3, 1 << 16
#: The regression is fitted on about this many documents of each language at most.
SAMPLE_PER_LANGUAGE = 1000
#: One in this many sampled documents sets the temperature instead of training.
CALIBRATION_SHARE = 5
#: Learning rate, its damping, elastic-net penalties and passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 1e-4, 1e-5, 4
UNKNOWN = "und"
#: Characters hashed at a time.
CHUNK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Weight of each feature and language, with the inverse document frequency applied.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams of a text in lower case, a chunk at a time."""
    text = f" {text.lower()} "
    for at in range(0, len(text), CHUNK):
        chars = np.frombuffer(text[max(0, at - LONGEST + 1):at + CHUNK].encode("utf-32-le", "replace"), np.uint32)
        skipped = min(at, LONGEST - 1)
        key = np.zeros(len(chars), np.uint32)
        for n in range(1, LONGEST + 1):
            back = chars[:len(chars) - n + 1]
            key = (key[1:] if n > 1 else key)[:len(back)] * np.uint32(0x01000193) + (back + np.uint32(n)) * np.uint32(0x9E3779B1)
            new = key[max(0, skipped - n + 1):]
            yield (new ^ (new >> np.uint32(15))) % np.uint32(FEATURES)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the documents each feature occurs, and how many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        seen = np.zeros(FEATURES + 1, bool)
        for batch in batches:
            for text in batch.column(0):
                seen[:] = False
                seen[FEATURES] = True
                for features in ngram_features(text.as_py()):
                    seen[features] = True
                total += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["feature", "n"])

    # At most FEATURES + 1 rows reach the driver.
    sums = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = np.zeros(FEATURES + 1, np.int64)
    for feature, n in sums.collect():
        table[feature] = n
    return table[:-1], int(table[-1])


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by follow-the-regularised-leader over (features, values, language) rows."""
    z, n = np.zeros((2, FEATURES + 1, n_languages))

    def solved(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            features, values, language = rows[i]
            at, x = np.append(features, FEATURES), np.append(values, 1.0)[:, None]
            w = solved(at)
            score = (w * x).sum(axis=0)
            p = np.exp(score - score.max())
            p /= p.sum()
            p[language] -= 1
            gradient = x * p
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    w = solved(np.arange(FEATURES + 1))
    return w[:-1], w[-1]


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature, of a geometric grid, with the least log loss."""
    if not len(scores):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-log_softmax(scores / t)[np.arange(len(scores)), languages].mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model on documents (key, text, lang), all of them non-null.

    ``key`` only spreads the sample; equal tables give equal models.
    """
    spark = labelled.sparkSession
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros(len(languages)), 1.0)
    frequency, n_docs = document_frequencies(labelled)
    idf = np.log((1 + n_docs) / (1 + frequency)) + 1
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / n))))
    spread = F.pmod(F.xxhash64("key", F.lit(11)), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.where(spread < share[F.col("lang")])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, langs = (c.to_pylist() for c in batch.columns)
            found = [np.unique(np.concatenate(list(ngram_features(t))), return_counts=True) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "key": keys, "lang": langs,
                "features": pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
                "counts": pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))})

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(frames)).sort_values("key", kind="stable")
        rows = []
        for at, counts, lang in zip(frame["features"], frame["counts"], frame["lang"], strict=True):
            rows.append((at.astype(np.int64), counts / counts.sum() * idf[at], languages.index(lang)))
        scale = 1 / np.mean([np.sqrt((v**2).sum()) for _, v, _ in rows])
        rows = [(at, v * scale, language) for at, v, language in rows]
        held = rows[::CALIBRATION_SHARE] if len(rows) > 10 * CALIBRATION_SHARE else []
        kept = [r for i, r in enumerate(rows) if i % CALIBRATION_SHARE] if held else rows
        weights, bias = fit_weights(kept, len(languages))
        scores = np.array([v @ weights[at] + bias for at, v, _ in held])
        temperature = fit_temperature(scores, np.array([r[2] for r in held], int))
        weights = (weights * idf[:, None] * scale).astype(np.float32)
        yield pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias.tobytes()], "temperature": [temperature]})

    # The sample is bounded, so one task can fit it; only the finished model reaches the driver.
    fitted = (sample.select("key", "text", "lang")
              .mapInArrow(features, "key string, lang string, features array<int>, counts array<int>")
              .repartition(1).mapInPandas(fit, "weights binary, bias binary, temperature double").first())
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(FEATURES, -1)
    return LanguageModel(languages, weights, np.frombuffer(fitted["bias"]), fitted["temperature"])


def predict_text(text: str | None, model: LanguageModel) -> tuple[str, float]:
    if not model.languages or not has_letter(text):
        return UNKNOWN, 0.0
    total, n = np.zeros(len(model.languages)), 0
    for features in ngram_features(text):
        n += len(features)
        counts = np.bincount(features, minlength=FEATURES) if len(features) > FEATURES else None
        total += counts @ model.weights if counts is not None else model.weights[features].sum(axis=0, dtype=np.float64)
    p = np.exp(log_softmax((total / n + model.bias)[None] / model.temperature)[0])
    return model.languages[int(p.argmax())], float(p.max())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents by their ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict_text(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_judged", judge("text")).select(
        *docs.columns, F.col("_judged.lang_pred").alias("lang_pred"), F.col("_judged.score").alias("score"))


def fold(docs_id: str, folds: int):
    """A number from 0 to ``folds`` - 1 that depends only on the id; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(docs_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """The documents to train on: those with a text and label, but for the held-out fifth."""
    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                       F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), fold(id_col, 5).alias("fold"))
    return rows.where("fold != 0 and lang is not null and text is not null").drop("fold")


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict every document's language with a model trained on four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels were not used.  A text that
    is null or has no letter gets ``und`` and score 0, as does every text if
    no document is labelled.  A learned language is any non-null label.
    Repeated rows are judged each time; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), (fold(id_col, 5) == 0).alias("held_out"),
                       F.col(text_col).alias("text"))
    return predict(rows, train(labelled_texts(docs, id_col, text_col, lang_col))).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of the whole ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
