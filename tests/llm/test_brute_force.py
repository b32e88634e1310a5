"""Corpus operators against direct versions on small made-up tables."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunlit.llm import blocks as B
from sunlit.llm import decontamination, id_files, neighbours, passages, simhash
from sunlit.llm.blocks import sent_rows, unpack
from sunlit.llm.packing import choose_cuts, pack_documents
from sunlit.llm.token_ids import TextEncoder, default_tokenizer, encoder
from sunlit.session import new_work_dir


def test_words_encode_like_whole_texts():
    plain = Tokenizer.from_file(default_tokenizer())
    texts = ["It's 12é, ok!? A\u00a0b\x1cC ΑΣ <|endoftext|> x", "don't… (stop.) a.b,c;", "", "ÉTÉ e\u0301 中文 😀!"]
    found = encoder(default_tokenizer()).encode(texts)
    assert [f.tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_are_learnt_apart_from_their_marks():
    plain, own = Tokenizer.from_file(default_tokenizer()), TextEncoder(default_tokenizer())
    texts = ["stone stone, stone. stone!? été; été$$", None, "", "(stone) stone-été ×, «x», 2.5 …,"]
    found = [ids.tolist() for ids in own.encode_each(pa.array(texts))]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert "stone" in own.words and not any(w.startswith("stone") and w != "stone" for w in own.words)


def test_windows_that_differ_late_are_told_apart():
    rng = np.random.default_rng(3)
    stem = rng.integers(97, 123, 46).astype(np.uint8)
    text = np.concatenate([np.append(stem, rng.integers(97, 99, 30)) for _ in range(60)]).astype(np.uint8)
    starts, firsts = rng.permutation(len(text) - passages.WINDOW), rng.integers(0, 9, len(text) - passages.WINDOW)
    windows = [text[s:s + passages.WINDOW].tobytes() for s in starts]
    least = {}
    for window, first in zip(windows, firsts.tolist(), strict=True):
        least[window] = min(first, least.get(window, first))
    wanted = [first > least[window] for window, first in zip(windows, firsts.tolist(), strict=True)]
    assert any(wanted) and passages.repeated_windows(text, starts, firsts).tolist() == wanted


def test_coded_ids_return():
    ids = np.array([7, 7, 300, 49407, 0, *range(70_000), 7], np.uint32)
    by_rank, control, data = id_files.encode_ids(ids)
    found = id_files.decode_ids(by_rank, np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(ids))
    assert (found == ids).all()


def _ids_of_documents(texts, end_id):
    plain = Tokenizer.from_file(default_tokenizer())
    return [np.array([*plain.encode(t or "", add_special_tokens=False).ids, end_id], "<u4") for t in texts]


def test_files_of_any_size_return_all_ids(spark):
    texts = ["One two three. " * n for n in range(12)] + [None, "", "é 中文 " * 300, "last"]
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, path string")
    wanted, start = [], 0
    for name, ids in sorted(zip(range(100, 0, -1), _ids_of_documents(texts, 1), strict=False), key=lambda pair: pair[0]):
        wanted.append((name, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    for file_ids, least in ((id_files.FILE_IDS, 1), (50, 5), (1, len(texts))):
        files = id_files.write_id_files(docs, new_work_dir(spark, "ids"), default_tokenizer(), 1, file_ids=file_ids)
        assert files.count() >= least
        assert sorted(tuple(r) for r in id_files.read_documents(files).collect()) == wanted


def test_pieces_hold_every_id_once(spark):
    texts = ["A sentence. And one more! " * n for n in (0, 1, 3, 40, 7)] + [None, "no end " * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids, pieces = _ids_of_documents(texts, 2), pack_documents(docs, default_tokenizer(), 2, size=64).collect()
    for r in pieces:
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes())
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) and r["offset"] + r["length"] <= 64
    for key in ("doc_id", "sequence_id"):
        at = "start" if key == "doc_id" else "offset"
        for _, group in itertools.groupby(sorted(pieces, key=lambda r: (r[key], r[at])), key=lambda r: r[key]):
            end = 0
            for r in group:
                assert r[at] == end
                end += r["length"]
    assert sum(r["length"] for r in pieces) == sum(map(len, ids))


def test_cuts_cost_least():
    positions, penalties = np.array([0, 3, 5, 8, 9, 14, 17]), np.array([0, 4.0, 0, 4, 0, 4, 0])
    size = 9

    def cost(cuts):
        lengths = np.diff(positions[list(cuts)])
        if lengths.max() > size:
            return np.inf
        return sum(0 if n & (n - 1) == 0 else size - n for n in lengths.tolist()) + penalties[list(cuts)].sum()

    options = [(0, *c, 6) for r in range(6) for c in itertools.combinations(range(1, 6), r)]
    assert cost(choose_cuts(positions, penalties, size)) == min(map(cost, options))


def test_fingerprints_link_like_all_pairs(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(60)]
    near = [base[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a, 12)]  # many in one part's bucket
    values = np.unique(np.array(base + near + [b ^ 5 for b in base[:9]], np.uint64)).view(np.int64).tolist()
    nodes = spark.createDataFrame([(v,) for v in values], "fp long")
    for distance in (1, 2):
        links = [tuple(r) for r in simhash.link_fingerprints(nodes, distance).collect()]
        pairs = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
        assert {frozenset(p) for p in links} <= {frozenset(p) for p in pairs}
        assert _groups(values, links) == _groups(values, pairs)


def _groups(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return group


def test_repeated_bytes_are_removed(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcé") for _ in range(draw.randint(2, 9)))
    shared = [" ".join(word() for _ in range(20)) for _ in range(4)] + ["z" * 300]
    texts = [" ".join(draw.choice(shared)[draw.randint(0, 30):] if draw.random() < 0.4 else word() for _ in range(12))
             for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"]) for r in passages.removal_report(docs).collect()}
    _check_removed(texts, found)


def _check_removed(texts, found):
    first: dict[bytes, int] = {}
    for i, raw in enumerate(t.encode() for t in texts):
        gone = np.zeros(len(raw) + 1, int)
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at:at + 50], i) < i:
                gone[at:at + 50] = 1
        assert found[i] == (gone.sum(), (np.diff(gone, prepend=0) == 1).sum())


def test_windows_around_a_common_phrase_are_spread(spark):
    draw = random.Random(6)
    phrase = "this made-up line stands in every one of the texts"[:45]
    ends = ["".join(draw.choices("abcdefgh", k=30)) for _ in range(9000)]
    texts = ["".join((*draw.choices("abcdefgh", k=30), phrase, draw.choice(ends))) for _ in range(24_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"]) for r in passages.removal_report(docs).collect()}
    _check_removed(texts, found)

    raw = [t.encode() for t in texts]
    text, stops = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw])
    keys, n = np.unique(passages.stretches(text, stops)[2], return_counts=True)
    assert n.max() > passages.CROWD
    sent = sent_rows("x", keys, (n * passages.PER_STRETCH + 2).astype(np.uint64), 1)
    shared = unpack(passages.choose_shared(sent)["shared"][0])
    dealt = {piece: key for _, _, piece, _, key in passages.shared_stretches(text, stops, shared)}
    assert np.unique(np.array(list(dealt.values()), np.uint64), return_counts=True)[1].max() <= passages.CROWD


def test_curve_steps_to_a_neighbour():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_equal_cosines_go_to_smaller_ids(spark):
    # One query and 40 vectors at the same angle to it, each along another axis.
    rows = [(0, [1.0] * 40), *((i, [float(i == axis) for axis in range(1, 41)]) for i in range(40, 0, -1))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.nearest_neighbours(table, F.col("id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(i, i) for i in range(1, 6)]


def test_most_neighbours_are_found_in_many_blocks(spark):
    draw = np.random.default_rng(9)
    vectors = (draw.normal(size=(60, 16))[draw.integers(0, 60, 9000)] + 0.3 * draw.normal(size=(9000, 16))).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4)
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(table, F.col("id") % 50 == 0).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = units[::50] @ units.T
    cosine[np.arange(180), np.arange(0, 9000, 50)] = -2
    wanted = {(q * 50, v) for q, near in enumerate(np.argsort(-cosine, axis=1)[:, :5].tolist()) for v in near}
    assert len(found) == 900 and len(found & wanted) >= 0.9 * 900


def test_contained_items_are_those_of_all_pairs(spark):
    draw = random.Random(8)
    words = lambda n: [draw.choice("abcdefghij") + str(draw.randint(0, 99)) for _ in range(n)]
    items = [words(n) for n in (4, 5, 6, 9, 15, 16, 24, 31, 32, 40, 64, 150, 400)]
    texts = []
    for item in items * 12:
        gap = draw.randint(0, max(1, len(item) // 6))  # leaves out a stretch, or changes a word
        at = draw.randint(0, len(item) - 1)
        part = item[:at] + item[at + gap:] if draw.random() < 0.5 else [*item[:at], "new", *item[at + 1:]]
        texts.append(words(draw.randint(0, 900)) + draw.choice([item, part]) + words(draw.randint(0, 90)))
    items.append(list("这是一个问题"))
    texts.append([*"看这是一个问题吗"])
    space = lambda text: ("" if text[0] > "　" else ", ").join(text).upper()
    table = lambda rows, name: spark.createDataFrame([(i, space(t)) for i, t in enumerate(rows)], f"{name} long, text string")
    shingles = lambda text: {tuple(text[i:i + 5]) for i in range(len(text) - 4)}
    wanted = {}
    for (d, text), (i, item) in itertools.product(enumerate(map(shingles, texts)), enumerate(map(shingles, items))):
        if item and len(item & text) / len(item) >= 0.8:
            wanted[d, i] = len(item & text) / len(item)
    found = decontamination.find_contained(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found} == wanted
    assert any(share < 1 for share in wanted.values()) and len(found) == len(wanted)
    sketched = decontamination.sketch_items(table(items, "item_id").withColumn("words", decontamination.words(F.col("text"))), 0.8)
    assert sketched.where("needed < 1").count() == 0 and sketched.count() < sum(map(len, map(shingles, items))) / 2


def test_blocks_are_small_however_the_table_is_read(spark, monkeypatch):
    monkeypatch.setattr(B, "BLOCK_BYTES", 1 << 20)
    texts = ["the same text " * 100] * 3000 + ["a longer text " * 2000] * 150
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    names, n = B.write_blocks(docs, new_work_dir(spark, "blocks") + "/written")
    found = [[row for rows in B.read_block(r["block"]) for row in rows.to_pylist()] for r in names.collect()]
    assert n == len(found) == names.rdd.getNumPartitions() and n >= 5
    assert max(sum(len(row["text"]) for row in rows) for rows in found) < (1 << 20) + 100 * len(texts[-1])
    assert sorted((row["doc_id"], row["text"]) for rows in found for row in rows) == list(enumerate(texts))


def test_blocks_are_written_in_small_pages(spark):
    """A page is in memory as a whole, both while it is written and while it is read."""
    docs = spark.createDataFrame([(i, f"{i} text " * 1000) for i in range(4000)], "doc_id long, text string").coalesce(1)
    names, n = B.write_blocks(docs, new_work_dir(spark, "blocks") + "/written")
    assert n == 1
    before = pa.total_allocated_bytes()
    rows = B.read_block(names.first()["block"], rows=10)
    assert len(next(rows)) == 10
    assert pa.total_allocated_bytes() - before < 8 << 20
    assert 10 + sum(map(len, rows)) == 4000
