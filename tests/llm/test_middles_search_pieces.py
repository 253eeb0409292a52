"""Fill-in-the-middle texts, ranked search and SentencePiece ids against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re

import duckdb
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from stationlake.llm import lexical_search, middles, piece_bpe

SCHEMA = "doc_id long, text string, form string, term string, rank int"

# Made up for the tests: texts that are odd in some way.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "one", " lead  double  trail ", "é", "日本語 のテキスト  🙂", "has <M> inside", "ends with <", "x" * 20_000,
    "▁low▁line ▁ ", "naïve café №5 " * 400, "a<P", "\x00 null \x0b\x0c", "ſt ﬁ Ａ <s> </s> <0x41>", " " * 100 + "x", "---===___" * 30,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(9 * k, text, "clash", "clash", 3) for k, text in enumerate(ODD_TEXTS * 3)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None), (36, "one", "x", "x", 1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")


def plain_middle(doc_id, text, unit="tokens"):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+" if unit == "tokens" else r"(?s:.)", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if doc_id is None or not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", middles.UNITS)
def test_middles_move_as_in_a_plain_version_and_back(odd_docs, docs, unit):
    for source in (odd_docs, docs):
        moved = middles.move_middles(source, seed=42, unit=unit)
        got = moved.withColumn("restored", middles.restore_text(moved["output"], moved["form"])).collect()
        texts = source.select("doc_id", "text").collect()
        assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr((i, *plain_middle(i, text, unit))) for i, text in texts)
        assert sorted((repr(r["doc_id"]), r["restored"]) for r in got) == sorted((repr(i), text or "") for i, text in texts)


def test_middles_of_nothing_and_of_an_unknown_unit(spark, odd_docs):
    assert middles.move_middles(spark.createDataFrame([], SCHEMA), seed=1).collect() == []
    with pytest.raises(ValueError):
        middles.move_middles(odd_docs, seed=1, unit="lines")


def test_search_equals_sql(spark, sf_small, docs):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_small}/{name}.parquet')")
    expected = con.sql(lexical_search.LEXICAL_SEARCH_SQL).fetchall()
    queries = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    for sizes in ({}, {"set_bytes": 2000, "index_bytes": 50_000}):
        got = lexical_search.search(docs.repartition(3), queries, **sizes)
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def plain_search(docs, queries, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(doc_id, terms(text)) for doc_id, text in docs if doc_id is not None and terms(text)]
    total = sum(len(words) for _, words in held)
    found = []
    for item_id, text in queries:
        ranked = []
        for doc_id, words in held:
            m, score = 75 + 25 * len(words) * len(held) // total, 0
            for term in terms(text):
                w = int(np.floor(1000 * np.log((2 * len(held) + 2) / (2 * sum(term in other for _, other in held) + 1))))
                score += w * (1_000_000_000 * words.count(term) // (1000 * words.count(term) + 12 * m))
            ranked.append((-score, doc_id))
        found += [(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(x for x in ranked if x[0])[:top])]
    return sorted(found)


def test_search_of_odd_rows(spark, odd_docs):
    rng = random.Random(5)
    texts = [(1000 + k, " ".join(rng.choices(["red", "Green", "blue", "tea", "sun", "moon"], [9, 5, 3, 2, 1, 1], k=rng.randint(1, 12)))) for k in range(300)]
    mixed = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    queries = [(1, "red red Sun"), (2, "日本語 café"), (3, "..."), (4, "moon unheard tea blue"), (5, "red green blue tea sun moon"), (None, "red"), (6, None)]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string").withColumn("doc_id", F.lit(7))
    rows = [tuple(r) for r in mixed.collect()]
    got = lexical_search.search(mixed, asked, top=7, index_bytes=1000)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, [q for q in queries if None not in q], 7)


def test_search_of_nothing(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    one = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(odd_docs, none).collect() == []
    assert lexical_search.search(none, one).collect() == []


@pytest.fixture(scope="module")
def pieces():
    return piece_bpe.load_codec(piece_bpe.model_path())


def test_piece_ids_equal_the_library(odd_docs, docs, pieces):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_bpe.model_path(os.environ["TOKENIZER_DIR"]))
    for source in (odd_docs, docs):
        encoded = piece_bpe.encode_pieces(source, piece_bpe.model_path())
        got = piece_bpe.decode_pieces(encoded, piece_bpe.model_path()).collect()
        expected = [(i, library.encode(text or "")) for i, text in source.select("doc_id", "text").collect()]
        assert sorted(repr((r["doc_id"], r["n_tokens"], r["ids"], r["decoded"])) for r in got) == sorted(
            repr((i, len(ids), ids, library.decode(ids))) for i, ids in expected)


def test_piece_ids_of_random_texts(pieces):
    rng = random.Random(3)
    known = list(pieces.ids)
    for k in range(6000):
        text = "".join((rng.choice(known), rng.choice(" ab▁te"), chr(rng.choice([rng.randint(0, 0x2FFF), rng.randint(0x1F000, 0x1FFFF)])))[k % 3]
                       for _ in range(rng.randint(1, 40)))
        assert np.frombuffer(pieces.encode(text), "<i4").tolist() == pieces.model.encode(text), text
        ids = [rng.choice([0, *range(3, 32000 if k % 2 else 260)]) for _ in range(6)] if k < 600 else []
        assert pieces.decode(ids) == pieces.model.decode(ids)


def test_pieces_of_an_empty_table(spark):
    encoded = piece_bpe.encode_pieces(spark.createDataFrame([], SCHEMA), piece_bpe.model_path())
    assert piece_bpe.decode_pieces(encoded, piece_bpe.model_path()).collect() == []
