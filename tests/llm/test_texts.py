"""Text operators against plain one-document-at-a-time versions of what they compute."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from stationlake.llm import byte_bpe, decontamination, licenses, minhash, simhash, token_spans
from stationlake.llm.batches import hash_word
from stationlake.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, score double, fingerprint string"

# Made up for the tests: texts that are odd in some way.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", "A a A a A a", "tab\tand\x0bfeed\x0c", "é" * 50, "naïve café №5 " * 40,
    "no-break space and   wide\x1cone", "x" * 30_000, "don't we'll " * 3000, " lead  double  trail ", "12 345\r\n67" * 2000,
    "All rights reserved. CC BY all RIGHTS reserved", "🙂 emoji 🙂🙂 " * 30, "日本語のテキスト" * 20,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, 0.5, "clash") for k, text in enumerate(ODD_TEXTS)] + [(None, "no id", None, None), (3, "\n\n", 0.5, "clash")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.ranks_path()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest member of each component of values at most two bits apart, by comparing all pairs."""
    values = sorted(set(prints.values()))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for k, a in enumerate(values):
        for b in values[k + 1:]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    least = {}
    for doc_id, value in prints.items():
        least[find(value)] = min(doc_id, least.get(find(value), doc_id))
    return {doc_id: least[find(value)] for doc_id, value in prints.items()}


def test_simhash_groups_equal_all_pairs(spark, docs):
    rows = simhash.simhash_groups(docs).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    prints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints)
    assert len(rows) == len(texts)


def test_crowded_fingerprints_keep_every_link(spark):
    """Hundreds of values around one center, a chain of single steps, and values far from all."""
    rng = np.random.default_rng(5)
    center = int(rng.integers(1 << 62))
    values = {center ^ (1 << a) ^ (1 << b) for a in range(0, 40, 2) for b in range(1, 50, 3)}
    values |= {center ^ ((1 << k) - 1) for k in range(0, 60, 2)} | {int(v) for v in rng.integers(1 << 62, size=200)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.close_pairs(frame, 2)
    assert links.where("bit_count(u ^ v) > 2").count() == 0
    roots = {r["u"]: r["root"] for r in simhash.connected_components(links).collect()}
    plain = plain_groups({v: v % (1 << 64) for v in signed})
    assert {v: roots.get(v, v) for v in signed} == plain


def test_simhash_of_odd_rows(spark, odd_docs):
    rows = simhash.simhash_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (0, 1, 2, 3)} == {0}
    assert {r["component_id"] for r in rows if r["doc_id"] in (0, 1, 2, 3)} == {0}
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in rows}
    assert simhash.simhash_groups(empty(spark)).count() == 0
    with pytest.raises(ValueError, match="even"):
        simhash.simhash_groups(odd_docs, max_bits=3)


def test_one_row_of_each_group_is_kept(spark):
    """Repeated rows, a doc_id with several texts, and rows without a doc_id."""
    one, two, three, four = (" ".join(f"{word}{k}" for k in range(30)) for word in ("oak", "elm", "ash", "fir"))
    rows = [(1, one), (1, one), (1, two), (2, one), (3, two), (None, two), (None, three), (None, three), (None, four), (5, four), (5, four)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id int, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, two), (None, three), (5, four)], key=str)


def test_clashing_columns_do_not_change_what_is_kept(spark):
    """The operators that keep documents, over documents with columns named like their own."""
    names = ["kept_id", "kept_key", "repeated", "row", "fingerprint", "leaking_id", "label", "place", "learn", "sample_id"]
    text = " ".join(f"oak{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "elm")], "doc_id long, text string").select("*", *(F.lit(k).alias(n) for k, n in enumerate(names)))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    seen = decontamination.drop_leaking(docs, spark.createDataFrame([(5, text)], "item_id long, text string"))
    assert seen.columns == docs.columns and [r["doc_id"] for r in seen.collect()] == [3]
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    assert labelled_sample(docs, labels, "quality", 10, 10).count() == 3


def reference_encoding(path):
    own = byte_bpe.load_encoding(path)
    return tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own._mergeable_ranks, special_tokens={})


def test_tree_encoding_equals_encoding_in_one_piece(docs, ranks):
    whole, table = reference_encoding(ranks), byte_bpe.token_table(ranks)
    texts = [t or "" for t in ODD_TEXTS if len(t or "") < 20_000] + [r["text"] or "" for r in docs.select("text").limit(60).collect()]
    for text in texts:
        expected = whole.encode_ordinary(text)
        for leaf in (1, 7, 100):
            if leaf > 1 or len(text) < 2000:
                ids = byte_bpe.encode(text, whole, leaf)
                assert ids.tolist() == expected
        assert byte_bpe.decode(ids, table, 3) == text.encode()


def test_documents_round_trip(spark, odd_docs, ranks):
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, ranks), ranks).collect()
    assert sorted(bytes(r["decoded"]) for r in rows) == sorted((r["text"] or "").encode() for r in odd_docs.collect())
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in rows)
    assert byte_bpe.encode_documents(empty(spark), ranks).count() == 0


def test_tokens_of_lines(spark, odd_docs, ranks):
    whole = reference_encoding(ranks)
    for rule in token_spans.RULES:
        lines = {}
        for r in token_spans.line_token_counts(odd_docs.where("doc_id != 3"), ranks, rule).collect():
            lines.setdefault(r["doc_id"], []).append(r)
        for doc_id, found in lines.items():
            text = ODD_TEXTS[doc_id] or ""
            found.sort(key=lambda r: r["line"])
            assert "".join(text[r["start"]:r["end"]] for r in found) == text
            assert [text[r["start"]:r["end"]] for r in found] == (re.findall(r"[^\n]*\n|[^\n]+$", text) or [""])
            assert sum(r["n_tokens"] for r in found) == len(whole.encode_ordinary(text))


def test_a_crossing_token_counts_once():
    """One token of bytes 2 to 7 over parts that end at 3, 6 and 9."""
    tokens, parts = np.array([2, 7, 9]), np.array([3, 6, 9])
    assert token_spans.attribute(tokens, parts, "first").tolist() == [2, 0, 1]
    assert token_spans.attribute(tokens, parts, "last").tolist() == [1, 0, 2]
    assert token_spans.attribute(tokens, parts, "most").tolist() == [1, 1, 1]


def plain_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_license_phrases_are_found_wherever_they_stand(spark, docs, odd_docs):
    for frame in (docs, odd_docs):
        rows = {(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in licenses.scan_licenses(frame).collect()}
        assert rows == {(r["doc_id"], *plain_phrases(r["text"])) for r in frame.collect()}
    assert licenses.scan_licenses(empty(spark)).count() == 0


def test_license_notices(spark):
    texts = {
        1: "x y. Released under the MIT License.", 2: "the licence of mit", 3: "Licensed under the Apache License, Version 2.0",
        4: "This work is licensed under the GNU General Public License, version 3.", 5: "Licensed under CC BY-NC 4.0. All rights reserved.",
        6: "all rights all reserved rights", 7: "license",
    }
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [rows[k]["labels"] for k in texts] == ["mit", "", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc,reserved", "", ""]
    assert rows[2]["score"] == 0 and rows[1]["score"] == pytest.approx(1)


def plain_notices(text, weights, least=licenses.LEAST_SHARE):
    """Labels and best share by comparing every phrase and notice with every place of a text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    labels, best = set(), 0.0
    for label, notice, key in [*((label, phrase, phrase) for phrase, label in licenses.PHRASES.items()), *licenses.NOTICES]:
        notice, key = notice.split(), key.split()
        place = next(k for k in range(len(notice)) if notice[k:k + len(key)] == key)
        for k in range(len(words)):
            if words[k:k + len(key)] == key:
                there = [0 <= k - place + i < len(words) and words[k - place + i] == word for i, word in enumerate(notice)]
                share = sum(weights[word] for word, found in zip(notice, there) if found) / sum(weights[word] for word in notice)
                if share >= least:
                    labels.add(label)
                    best = max(best, share)
    return ",".join(sorted(labels)), best


def test_notices_match_a_comparison_of_every_place(spark, docs, odd_docs):
    """Invented texts hold notices whole, cut at either end, with words changed, and side by side."""
    rng = random.Random(11)
    texts = [""]
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            words = rng.choice([*licenses.PHRASES, *(notice.text for notice in licenses.NOTICES)]).split()
            words = words[rng.choice([0, 0, 1, 3]):len(words) - rng.choice([0, 0, 1, 2])]
            parts += [rng.choice(licenses.VOCABULARY) if rng.random() < 0.05 else word for word in words]
        texts.append(" ".join(parts))
    made_up = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for frame in (made_up, docs, odd_docs):
        weights = licenses.word_weights(frame)
        found = sorted(((row["doc_id"] or -1, row["labels"], round(row["score"], 9)) for row in licenses.scan_licenses(frame, weights).collect()))
        want = ((row["doc_id"] or -1, *plain_notices(row["text"], weights)) for row in frame.collect())
        assert found == sorted((doc_id, labels, round(share, 9)) for doc_id, labels, share in want)


def words_of(text):
    return re.findall(r"[a-z0-9\x80-\u07FF]+|[\u0800-\U0010FFFF]", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(docs, items):
    """Pairs with a stretch of enough equal words in some alignment, by trying every alignment."""
    found = set()
    for item_id, item in items:
        b = words_of(item)
        length = min(decontamination.STRETCH_WORDS, len(b))
        for doc_id, text in docs if b else ():
            a = words_of(text)
            for shift in range(length - len(b), len(a) - length + 1):
                low, high = max(0, -shift), min(len(b), len(a) - shift)
                equal = [a[k + shift] == b[k] for k in range(low, high)]
                if any(sum(equal[k:k + length]) >= decontamination.LEAST_EQUAL * length for k in range(len(equal) - length + 1)):
                    found.add((doc_id, item_id))
                    break
    return found


def test_leaks_with_replaced_words(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(3000)]

    def text(n):
        return list(rng.choice(vocabulary, n))

    items = [(k, text(int(rng.integers(5, 50)))) for k in range(12)]
    docs = []
    for k in range(60):
        words = text(120)
        if k % 2:
            passage = list(items[k % 12][1])
            for at in range(int(rng.integers(8)), len(passage), 9):
                passage[at] = "changed"
            words[40:40] = passage
        docs.append((k, " ".join(words).title() + ("." if k % 3 else "")))
    items = [(k, " ".join(words)) for k, words in items]
    found = decontamination.find_leaks(
        spark.createDataFrame([*docs, (99, None), (None, "a")], "doc_id long, text string"),
        spark.createDataFrame([*items, (98, None), (97, "")], "item_id long, text string"), block_bytes=600)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == plain_leaks(docs, items)


def test_leaks_of_short_and_unspaced_items(spark):
    """Made-up items of one to eight words, whole and with one word replaced at each place, and sentences without spaces."""
    items = [(n, " ".join(f"item{n}word{k}" for k in range(n))) for n in range(1, 9)]
    items += [(20, "我们今天去北京看长城然后回家吃饭"), (21, "昨日は雨でした"), (22, "same " * 6), (23, "...")]
    docs = [(0, "nothing here"), (1, "大家好，" + items[8][1] + "吧。昨日は雪でした"), (2, "same " * 50)]
    for n, item in items[:8]:
        for k in range(-1, n):
            words = [word if j != k else "other" for j, word in enumerate(item.split())]
            docs.append((len(docs), " ".join(("before", *words, "after") if k % 2 else words)))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert got == plain_leaks(docs, items) and {(1, 20), (1, 21), (2, 22)} <= got
    kept = decontamination.drop_leaking(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _ in docs} - {d for d, i in got if len(words_of(dict(items)[i])) >= 5}


def test_repeated_words_cost_no_more_than_their_alignments():
    """A text of one word, 20,000 times, against an item of the same word 300 times."""
    passages = decontamination._passages([(7, "word " * 300)], 1)
    data = np.frombuffer(b"word " * 20_000, np.uint8)
    words, first = decontamination._hashed_words(data, np.array([0, len(data)]))
    tracemalloc.start()
    begun = time.process_time()
    found = list(decontamination._overlaps(passages, words, first))
    assert time.process_time() - begun < 10 and tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    assert max(equal for _, _, equal, _ in found) == 300 and len(found) >= 19_701


def test_leaks_without_rows(spark, docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert decontamination.drop_leaking(empty(spark), spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string")).count() == 0


def test_minhash_estimates_the_similarity_of_shingle_sets(spark, odd_docs):
    rng = np.random.default_rng(9)
    words = [f"t{k}" for k in rng.integers(100_000, size=2000)]
    a, b = " ".join(words[:1500]), " ".join(words[500:])
    frame = spark.createDataFrame([(1, a, b), (2, a, a), (3, a, "other"), (4, None, "")], "id long, x string, y string")
    rows = {r["id"]: r for r in minhash.add_fingerprints(frame, {"x": "fx", "y": "fy"}, {"near": ("x", "y")}).collect()}
    assert abs(rows[1]["near"] - 0.5) < 0.2
    assert rows[2]["near"] == rows[4]["near"] == 1 and rows[3]["near"] < 0.1
    assert rows[2]["fx"] == rows[2]["fy"] == rows[1]["fx"]
    prints = minhash.add_fingerprints(odd_docs.select("doc_id", "text"), {"text": "print"}).collect()
    assert len(prints) == odd_docs.count() and len({len(r["print"]) for r in prints}) == 1


def test_word_hashes_tell_words_apart():
    words = ["a", "b", "ab", "ba", "aa", "é", "word", "words"]
    assert len({hash_word(word) for word in words}) == len(words)


def _shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()


def test_similar_texts_equal_a_search_through_all(spark, docs, odd_docs):
    """Ordinary documents, then rows made up for the test: odd ones, copies and edited copies."""
    long_text = " ".join(f"word{k}" for k in range(200))
    edited = [(100 + k, " ".join(f"word{n}" if n != 7 * k else "other" for n in range(200)), None, None) for k in range(30)]
    made_up = odd_docs.union(spark.createDataFrame([*edited, (200, long_text.upper(), None, None), (201, long_text, None, None)], SCHEMA))
    for queries, corpus in ((docs.where("doc_id % 20 = 0"), docs), (made_up, made_up)):
        sets = {(row["doc_id"], row["text"]): _shingle_set(row["text"]) for row in corpus.collect() if row["doc_id"] is not None}
        want = {}
        for row in queries.collect():
            asked = _shingle_set(row["text"])
            for (doc_id, _), held in sets.items():
                if asked and row["doc_id"] not in (None, doc_id) and len(asked & held) >= 0.8 * len(asked | held):
                    want[row["doc_id"], doc_id] = len(asked & held) / len(asked | held)
        got = {(row["query_id"], row["doc_id"]): row["similarity"] for row in minhash.find_similar(queries, corpus).collect()}
        assert want and got == pytest.approx(want)
    assert minhash.find_similar(made_up.limit(0), made_up).isEmpty()
