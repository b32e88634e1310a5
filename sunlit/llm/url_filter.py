"""URL filtering: explicit host and path rules, then a character language-model ratio.

Two smoothed variable-order Markov models learn the characters of the URLs
that the rules allow and block.  A URL without a rule is judged by the
difference of the two log-likelihoods per character, against a threshold set
on rule-labelled URLs that the models have not seen.

Character sequences of 1 to ``ORDER + 1`` characters are counted in a table of
``SLOTS`` hashed slots per model, so a model has the same size whatever the
input; all labelled URLs are counted.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest context in characters, hashed slots of a model, and weight of the shorter context.
ORDER, SLOTS, SMOOTHING = 4, 1 << 19, 2.0
#: One in this many labelled URLs sets the threshold instead of training.
CALIBRATION_SHARE = 5
#: Width of the bins of the per-character difference when the threshold is set.
BIN = 0.01

#: (verdict, host, path prefix)
WEB_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest fitting rule, or nulls.

    A rule fits its host and every subdomain, where the path starts with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, rule_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), host).endswith("." + rule_host)) & path.startswith(prefix)
        rule = F.when(fits, F.lit(rule_host + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def _sequences(urls: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the sequences that end at each character, by length, and each URL's end.

    Row 0 is the empty sequence; a URL starts after ``ORDER`` blank characters
    and ends with one more.
    """
    texts = [" " * ORDER + (u or "") + " " for u in urls]
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    slots = np.zeros((ORDER + 2, len(chars)), np.int64)
    key = np.zeros(len(chars), np.uint64)
    for n in range(1, ORDER + 2):
        back = np.concatenate([np.zeros(n - 1, np.uint64), chars[:len(chars) - n + 1]])
        key = (key + back + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
        slots[n] = (key >> np.uint64(20)).astype(np.int64) % SLOTS
    return slots, np.cumsum([len(t) for t in texts])


def _inside(ends: np.ndarray, n: int) -> np.ndarray:
    """Which characters belong to a URL or end it, not to the blanks before it."""
    inside = np.ones(n, bool)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    inside[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return inside


def count_sequences(labelled: DataFrame) -> np.ndarray:
    """Counts by model (0 allowed, 1 blocked), kind (0 as context, 1 whole) and slot."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(4 * SLOTS, np.int64)
        for frame in frames:
            for model, urls in frame.groupby("blocked")["url"]:
                slots, ends = _sequences(urls)
                at = np.flatnonzero(_inside(ends, slots.shape[1]))
                for n in range(1, ORDER + 2):
                    total += np.bincount((2 * int(model) + 1) * SLOTS + slots[n, at], minlength=len(total))
                    total += np.bincount(2 * int(model) * SLOTS + slots[n - 1, at - 1] * (n > 1),
                                         minlength=len(total))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"slot": found, "n": total[found]})

    # At most 4 * SLOTS rows reach the driver, however many URLs there are.
    sums = labelled.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.zeros(4 * SLOTS, np.float32)
    table[sums["slot"]] = sums["n"]
    return table.reshape(2, 2, SLOTS)


def ratio_per_character(urls: pd.Series, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood as an allowed URL minus that as a blocked one, per character."""
    if not len(urls):
        return np.zeros(0)
    slots, ends = _sequences(urls)
    at = np.flatnonzero(_inside(ends, slots.shape[1]))
    score = np.zeros((2, slots.shape[1]))
    for model in (0, 1):
        p = np.full(len(at), 1.0 / 128)
        for n in range(1, ORDER + 2):  # each context leans on the next shorter one
            context = counts[model, 0, slots[n - 1, at - 1] * (n > 1)]
            p = (counts[model, 1, slots[n, at]] + SMOOTHING * p) / (context + SMOOTHING)
        score[model, at] = np.log(p)
    sums = np.add.reduceat(score[0] - score[1], np.concatenate([[0], ends[:-1]]).astype(np.int64))
    return sums / (np.diff(ends, prepend=0) - ORDER)


def choose_threshold(labelled: DataFrame, counts) -> float:
    """The difference that separates unseen labelled URLs with the least mean error of both kinds."""

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ratio = ratio_per_character(frame["url"], counts.value)
            yield pd.DataFrame({"bin": np.floor(ratio / BIN).astype(np.int64), "blocked": frame["blocked"]})

    bins = (labelled.mapInPandas(judge, "bin long, blocked boolean").groupBy("bin")
            .agg(F.sum(F.col("blocked").cast("long")).alias("blocked"),
                 F.sum((~F.col("blocked")).cast("long")).alias("allowed")).toArrow().to_pandas().sort_values("bin"))
    if bins["blocked"].sum() == 0 or bins["allowed"].sum() == 0:
        return 0.0
    passed = 1 - np.concatenate([[0], np.cumsum(bins["blocked"]) / bins["blocked"].sum()])
    lost = np.concatenate([[0], np.cumsum(bins["allowed"]) / bins["allowed"].sum()])
    best = np.flatnonzero(np.isclose(passed + lost, (passed + lost).min()))
    edges = np.append(bins["bin"].to_numpy(), bins["bin"].iloc[-1] + 1) * BIN
    return float(edges[best[len(best) // 2]])


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Judge every URL: host, path, the longest fitting rule and the verdict.

    Without a rule the verdict is the models'; ``ratio`` is their difference
    per character and ``threshold`` what it must reach for ``allow``.  A null
    URL counts as an empty one.  If the rules label no URL of one kind, the
    threshold is zero.  Repeated rows are judged, and count, each time; an
    empty table gives an empty result.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
              .withColumns({"host": host, "path": path}).withColumns({"rule": rule, "by_rule": verdict}))
    labelled = judged.where("rule is not null").select("url", (F.col("by_rule") == "block").alias("blocked"))
    held = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    counts = spark.sparkContext.broadcast(count_sequences(labelled.where(~held)))
    threshold = choose_threshold(labelled.where(held), counts)

    @F.pandas_udf("double")
    def ratio(urls: pd.Series) -> pd.Series:
        return pd.Series(ratio_per_character(urls, counts.value))

    by_model = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return (judged.withColumn("ratio", ratio("url"))
            .select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"),
                    "ratio", F.lit(threshold).alias("threshold")))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every URL of the ``pages`` table by the web rules and the models they train."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), WEB_RULES)
