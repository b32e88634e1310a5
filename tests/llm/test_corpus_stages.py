"""Single stages of the corpus preparation on small made-up tables."""

import pytest

import corpus_pipeline
from sunlit.llm.language import fold


def test_unlabelled_documents_are_kept(spark):
    rows = [(i, t, None) for i, t in enumerate(["one text", "été", "12 34", "", None, "中文"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5]


def test_labels_only_in_the_held_out_fifth(spark):
    held = spark.range(100).where(fold("id", 5) == 0).first()["id"]
    docs = spark.createDataFrame([(held, "one text", "en"), (held, "another", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


WORDS = "river stone cloud paper green table light quiet seven under winter music garden bridge silver window".split()


def sentence(number, n=30):
    """Made-up words that differ between numbers."""
    return " ".join(WORDS[(number * 7 + i * i + i * number) % 16] + str((number * 31 + i * 17) % 97) for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with repeated and null ids, and columns named like those that the operators add."""
    passage = sentence(90, 60)
    rows = [(i, sentence(i)) for i in range(12)]
    rows += [(3, sentence(3)), (3, sentence(50)), (None, sentence(3)), (None, sentence(51)), (None, None), (40, ""), (41, "12 34"),
             (42, f"{sentence(60)} {passage}"), (43, f"{sentence(61)} {passage}"), (44, f"{sentence(62)} {sentence(80)} {sentence(63)}"),
             (44, sentence(64)), (45, sentence(65) * 200)]
    docs = spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, "x", len(t or ""), 0.5, "x", 7, 7, 7, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                 "lang_pred string, first long, found long, key long, row string")
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.coalesce(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, sentence(80)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts(docs):
    return sorted(str((r["doc_id"], r["text"])) for r in docs.collect())


def test_stages_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    letters = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert texts(letters) == texts(docs.where("text rlike '[a-z]'"))
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, letters, folder)
    assert single.count() == letters.select("text").distinct().count() == letters.count() - 2
    cut = {(r["doc_id"], r["text"][:9]): r for r in corpus_pipeline.cut_repeated_passages(spark, single, folder).collect()}
    assert cut[42, sentence(60)[:9]]["text"].endswith(sentence(90, 60)) and sentence(90, 60) not in cut[43, sentence(61)[:9]]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in cut.values())
    clean = corpus_pipeline.drop_contaminated(spark, single, folder)
    assert clean.count() == single.count() - 1 and clean.where("doc_id = 44").first()["text"] == sentence(64)
    for stage in (letters, single, clean):
        assert stage.columns == docs.columns


def test_whole_preparation(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in pieces.collect()}
    assert ids == {*range(12), None, 42, 43, 44, 45}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder).count() == 0
