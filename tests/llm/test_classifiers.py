"""Text classifiers on held-out rows, and on rows that are odd or missing."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationlake.llm import queries, toxicity
from stationlake.llm.quality import fit_quality, quality_score
from stationlake.llm.toxicity import fit_toxicity, toxicity_score


@pytest.mark.parametrize(("job", "label"), [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, sf_small, job, label):
    scores = job(spark, sf_small)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scores.join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r[label] for r in rows) >= 0.9 * len(rows)


@pytest.mark.parametrize(("fit", "score", "label"), [(fit_quality, quality_score, "quality"),
                                                      (partial(fit_quality, piece_chars=None), quality_score, "quality"), (fit_toxicity, toxicity_score, "toxic")])
def test_odd_texts_and_missing_labels(spark, fit, score, label):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (None, "a b"), (3, "again"), (4, "é à ü " * 9)], "doc_id long, text string")
    for rows in ([], [(1, 1), (2, 1)], [(3, 0), (4, 1), (99, None), (None, 1)]):
        model = fit(docs, spark.createDataFrame(rows, f"doc_id long, {label} int"))
        scores = [r[0] for r in docs.select(score(F.col("text"), model)).collect()]
        assert len(scores) == 6 and all(0 <= x <= 1 for x in scores)
        assert docs.limit(0).select(score(F.col("text"), model)).count() == 0


def test_disguised_words_are_restored(spark):
    """Made-up text in which a word is disguised with digits, signs, gaps and drawn-out letters."""
    docs = spark.createDataFrame([("the rotten cabbage sat on a table with other rotten things and a cabbage " * 50,)], "text string")
    restore = toxicity.restorer(toxicity.spelling_model(toxicity.count_spellings(docs)))
    for disguised in ("r0tten", "ro77en", "r o t t e n", "r.o.t.t.e.n", "rooootten", "r0ttten"):
        assert restore(f"a {disguised} thing") == "a rotten thing", disguised
    assert restore("in 1984 it was 20 degrees") == "in 1984 it was 20 degrees"


def test_combined_disguises_are_restored(spark):
    """Made-up text with mild insults whose letters are disguised in several ways at once, and signs that disguise nothing."""
    words = ("worthless", "trash", "idiot", "stupid", "dog")
    docs = spark.createDataFrame([("the worthless trash of a stupid idiot and the stupid dog, said an idiot. the end! a dog " * 50,)], "text string")
    restore = toxicity.restorer(toxicity.spelling_model(toxicity.count_spellings(docs)))
    disguised = {"worthle$$": 0, "w0rth1e$$": 0, "tr@$h": 1, "+r@5h": 1, "idio+": 2, "!d!0+": 2, "i d 1 o t": 2, "i  d  !  0  +": 2, "iiiid10t": 2,
                 "s t u p 1 d": 3, "$.t.u.p.!.d": 3, "s - t - u - p - i - d": 3, "d o g": 4, "d 0 g": 4}
    for spot, word in disguised.items():
        assert restore(f"the {spot} said") == f"the {words[word]} said", spot
        assert restore(f"the {spot}!! said") == f"the {words[word]}!! said", spot
    for plain in ("the!! end!", "$$$ the $$$", "a dog$$$", "!!idiot!!", "100+ | 20 $"):
        assert restore(plain) == plain
    texts = [f"{start}{spot}{end}" for spot in disguised for start, end in (("", ""), ("the,", ", said"), ("\u201c", "\u201d"), ("the\n", "\n"))]
    plain = b" ".join(data.tobytes() for data, _ in toxicity.plain_texts(pa.array(texts), restore)).decode()
    assert len(re.findall("|".join(words), plain)) == len(texts)
