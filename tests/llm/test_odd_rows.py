"""Every corpus operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import pytest
from pyspark.sql import functions as F

from sunlit.llm import (
    compression_score, decontamination, id_files, language, neighbours, packing, passages, simhash, url_filter, warc,
)
from sunlit.llm.token_ids import default_tokenizer

LONG = "the quick brown fox jumps over the lazy dog and runs away. " * 400
TEXTS = [None, "", " \n", "one", "a,b", LONG, LONG, "été à la plage", "12 34", LONG[:3000] + "new end"]
SCHEMA = "doc_id long, text string, lang string, id long, fp long, words string, block string, hash int, word int"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], 0, 0, "x", "x", 0, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "one", "en", 0, 0, "x", "x", 0, 0)], SCHEMA)


OPERATORS = {
    "language": language.identify_languages,
    "near-duplicates": simhash.near_duplicates,
    "passages": passages.removal_report,
    "scores": lambda docs: compression_score.score_documents(docs, language.fold("doc_id", 2) != 0),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(odd, name):
    found = OPERATORS[name](odd).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r["doc_id"]) for r in odd.collect())
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_texts_without_letters_have_no_language(odd):
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(odd).collect()}
    assert [i for i, lang in found.items() if lang == "und"] == [0, 1, 2, 8]


def test_pieces_hold_every_id_once(odd):
    pieces = packing.pack_documents(odd, default_tokenizer(), 2, size=64)
    sums = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert all(r["n"] == r["end"] <= 64 for r in sums.collect())
    whole = {r["doc_id"]: r["n_tokens"] for r in id_files.read_documents(
        id_files.write_id_files(odd.where("doc_id != 3"), _folder(odd), default_tokenizer(), 2)).collect()}
    packed = pieces.where("doc_id != 3").groupBy("doc_id").agg(F.sum("length").alias("n"))
    assert {r["doc_id"]: r["n"] for r in packed.collect()} == {i: n for i, n in whole.items() if i is not None}
    assert packing.pack_documents(odd.limit(0), default_tokenizer(), 2).count() == 0


def _folder(df):
    from sunlit.session import new_work_dir

    return new_work_dir(df.sparkSession, "test")


def test_items_inside_long_documents(spark, odd):
    items = spark.createDataFrame([(1, LONG[:58]), (2, None), (3, "too short"), (4, "no document has these six words")],
                                  "item_id long, text string")
    found = decontamination.find_contained(odd, items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(5, 1), (6, 1), (9, 1)]
    assert decontamination.find_contained(odd.limit(0), items).count() == 0
    assert decontamination.find_contained(odd, items.limit(0)).count() == 0


def test_archives_hold_equal_payloads_once(spark):
    page = "<p>" + "x" * 200
    rows = [(4, "http://a/ b\n", page), (2, None, page), (3, "c", "short"), (5, "c", "short"), (6, "d", None), (None, "e", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    found = {r["page_id"]: r for r in warc.read_archives(warc.store_pages(pages, _folder(pages))).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        4: ("revisit", 2), 2: ("response", None), 3: ("response", None), 5: ("response", None), 6: ("response", None),
        None: ("revisit", 2)}
    assert found[4]["payload_bytes"] == 203 and found[4]["payload_digest"] == found[2]["payload_digest"]
    assert warc.read_archives(warc.store_pages(pages.limit(0), _folder(pages))).count() == 0


def test_urls_by_rule_and_model(spark):
    rows = [(1, "http://A.Org/x?q"), (2, "https://m.example.org/es/1"), (3, "no scheme"), (4, None), (5, "http://norg/"),
            (6, "x://example.org/en/17#top")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("ratio", F.lit(0))
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages, url_filter.WEB_RULES).collect()}
    assert [found[i]["rule"] for i in range(1, 7)] == ["org/", "example.org/es/", None, None, None, "example.org/en/1"]
    assert (found[1]["host"], found[1]["path"], found[3]["host"], found[4]["path"]) == ("a.org", "/x", "", "")
    assert found[6]["verdict"] == "block" and all(r["verdict"] in ("allow", "block") for r in found.values())
    assert url_filter.filter_urls(pages.limit(0), url_filter.WEB_RULES).count() == 0


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0, 1.0]),
            (6, [None, 1.0]), (7, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("node", F.lit(1))
    found = neighbours.nearest_neighbours(table, F.col("id") == 0, k=2).orderBy("rank").collect()
    assert [(r["vec_id"], round(r["score"], 9)) for r in found] == [(1, 1.0), (7, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("id") == 0).count() == 0
