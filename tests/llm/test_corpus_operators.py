"""Near duplicates, repeated passages, packing, token files, vector search and the pipeline."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mortality_panel.llm import (
    near_duplicates,
    sequence_packing,
    source_mixing,
    span_dedup,
    token_files,
    tokens,
    vector_search,
)
from mortality_panel.llm.tokens import TextEncoder, tokenizer_path
from mortality_panel.session import new_work_dir, ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(autouse=True)
def package(spark):
    ship_package(spark)


def shingles(text: str | None) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


@pytest.mark.parametrize("tile", [8, 128])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rng = np.random.default_rng(3)
    texts: list[str | None] = [None, "", " ", "one two", "One  two", "one two three"]
    for _ in range(12):
        base = [f"w{x}" for x in rng.integers(0, 500, int(rng.integers(5, 120)))]
        for _ in range(6):
            own = list(base)
            for k in rng.integers(0, len(own), int(rng.integers(0, 4))):
                own[k] = f"W{rng.integers(0, 500)}"
            texts.append(" ".join(own))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_texts_that_share_an_id_are_grouped_each_on_its_own(spark):
    one, two, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "abc")
    rows = [(1, one), (2, two), (5, one + " end"), (5, two + " end"), (5, other), (7, other), (7, other), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == [(1, 1), (2, 2), (5, 1), (5, 2), (5, 5), (7, 5), (7, 5), (8, 8)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, one), (2, two), (5, other), (8, "")]


def test_repeated_passage_stays_once(spark):
    passage = " ".join(f"Sentence number {k} of the shared passage is here." for k in range(8))
    rows = [(5, "Own start of five. " + passage + " Own end."), (3, passage + "\nOther text."),
            (9, None), (8, ""), (7, "Short. Text."), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in span_dedup.remove_repeats(docs).collect()}
    assert got == {5: "Own start of five. Own end.", 3: rows[1][1], 9: None, 8: "", 7: "Short. Text.",
                   None: ""}
    for text in (passage, "a " * 100, "\n\n x.\n", "No end"):
        assert "".join(span_dedup.units(text)) == text


def test_repeated_passage_inside_a_sentence_is_found(spark):
    rng = np.random.default_rng(5)

    def words(n: int) -> list[str]:
        return [f"w{x}" for x in rng.integers(0, 100_000, n)]

    rows, passages = [], []
    for k in range(60):
        passages.append(words(51))
        if k % 2:
            passages[k][int(rng.integers(0, 50))] += "."
        rows += [(2 * k + copy, " ".join(words(int(rng.integers(1, 30))) + passages[k] + words(copy * 9)))
                 for copy in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in span_dedup.remove_repeats(docs).collect()}
    for k, passage in enumerate(passages):
        first, second = rows[2 * k][1], rows[2 * k + 1][1].split()
        assert got[2 * k] == first
        left = got[2 * k + 1].split()
        # A few words at either edge may stay, and all words of its own do.
        assert len(second) - 51 <= len(left) <= len(second) - span_dedup.RUN_WORDS
        assert [w for w in left if w not in passage] == [w for w in second if w not in passage]


def check_plan(counts: dict[int, int], capacity: int) -> int:
    """Every piece has one place, and sequences have neither gaps nor overlaps."""
    sequences, seen = {}, {}
    for length, first, n, sequence, each, offset in sequence_packing.packing_plan(counts, capacity):
        for k in range(n):
            seen.setdefault(length, []).append(first + k)
            sequences.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
    assert {k: sorted(v) for k, v in seen.items()} == {k: list(range(n)) for k, n in counts.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_plans():
    rng = np.random.default_rng(4)
    for _ in range(300):
        capacity = int(rng.choice([7, 20, 64]))
        check_plan({int(k): int(rng.integers(1, 30))
                    for k in rng.integers(1, capacity + 1, int(rng.integers(0, 20)))}, capacity)
    assert check_plan({6: 2, 4: 2, 5: 2}, 10) == 3
    assert check_plan({10: 3, 1: 10}, 10) == 4


def test_documents_are_packed_whole(spark):
    texts = [None, "", "Hello there!", "word " * 150, "a b c " * 20, "Hello there!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    file = tokenizer_path(sequence_packing.TOKENIZER)
    got = sequence_packing.pack_documents(docs, file, 64).toPandas()
    tokenizer = Tokenizer.from_file(file)
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    assert got.groupby("doc_id")["length"].sum().tolist() == sizes
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]]
        assert rows["length"].sum() <= 64


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_give_the_library_ids(name, monkeypatch):
    texts = ["Hello there, it's  2 spaces", " lead", "trail ", "a\n\nb \n c", "tab\tand nbsp ñandú",
             "<|endoftext|> is text", "inside <|endoftext|> a text", "and<|endoftext|>in a word", "x", "", "end\n", "don't can't 12345 a1b2", " em space here"]
    texts = [*texts, "one | two ¤ three § |four| five", "| ¤ §", "§§ § a§b"]  # made-up uses of the marks
    encoder, plain = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    for remembered in (tokens.REMEMBERED, tokens.REMEMBERED, 0):
        monkeypatch.setattr(tokens, "REMEMBERED", remembered)
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected


def test_token_files_round_trip(spark):
    rng = np.random.default_rng(5)
    for ids in (np.zeros(1), np.full(5000, 7), rng.integers(0, 2 ** 32, 3000), rng.zipf(1.3, 5000) % 50000):
        content = token_files.to_file([None, 3], [b"", ids.astype("<u4").tobytes()])
        doc_ids, lengths, back = token_files.from_file(content)
        assert doc_ids == [None, 3] and lengths.tolist() == [0, len(ids)]
        assert (back == ids.astype("<u4")).all()
    docs = spark.createDataFrame([(5, "five"), (-2, None), (None, "none"), (5, "five"), (9, "n " * 3000)],
                                 "doc_id long, text string")
    folder = new_work_dir(spark, "tokens")
    files = token_files.write_files(docs, folder, tokenizer_path(token_files.TOKENIZER))
    got = token_files.read_files(spark, folder, files).toPandas().sort_values("start")
    assert got["doc_id"].fillna(-99).tolist() == [-99, -2, 5, 5, 9]
    assert got["start"].tolist() == [0, *got["n_tokens"].cumsum().tolist()[:-1]]


@pytest.mark.parametrize("rows_in_bucket, rows_in_query_block", [(4096, 1024), (16, 4)])
def test_search_equals_all_products(spark, monkeypatch, rows_in_bucket, rows_in_query_block):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", rows_in_bucket)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", rows_in_query_block)
    rng = np.random.default_rng(6)
    rows = [(k, (rng.normal(size=8) * rng.choice([0.1, 1, 5])).tolist()) for k in range(300)]
    rows += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, rows[0][1]), (304, [1.0, 2.0])]
    for k in range(200, 240):  # ties
        rows[k] = (k, rows[199][1])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vector_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0
    got = vector_search.top_products(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in rows[:300] + rows[303:304]}
    expected = {(q, r + 1, i, -s) for q in range(0, 300, 20) for r, (s, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == expected


def test_pipeline_stages_keep_the_document_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and 0 < kept.count(), name
    assert corpus_pipeline.run(spark, tables).where("length > 4096").count() == 0


def test_columns_named_like_helpers_stay(spark):
    passage = " ".join(f"Sentence number {k} of the shared passage is here." for k in range(8))
    extra = ["_doc", "_version", "_places", "_source", "_target", "_below", "_repeats", "_source_size"]
    rows = [(k, passage if k < 2 else f"Other text {k}.", "web", *[f"{k}"] * len(extra)) for k in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *extra])
    cut = span_dedup.remove_repeats(docs).collect()
    mixed = source_mixing.with_repeats(docs, source_mixing.source_shares(docs)).collect()
    assert len(cut) == len(mixed) == 4
    assert all(r[c] == str(r["doc_id"]) for r in [*cut, *mixed] for c in extra)
    assert sorted(r["n_removed"] > 0 for r in cut) == [False] * 3 + [True]
    named = docs.selectExpr("doc_id", "text", "source", "_doc AS _row", "_doc AS _copy", "_doc AS n_chars")
    assert {r["_copy"] for r in corpus_pipeline.mix_sources(spark, named, "").collect()} <= set("0123")
    kept = corpus_pipeline.keep_one_of_each_group(spark, named.where("doc_id < 2"), "").collect()
    assert [(r["doc_id"], r["_row"]) for r in kept] == [(0, "0")]
