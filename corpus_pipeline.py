"""A corpus made ready for training: good, clean, different and unseen documents, as tokens.

Each stage takes the documents that the one before it kept, written and read again, so that a lost
executor never costs more than the stage it was lost in. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.byte_bpe import decode_documents, encode_documents, ranks_path
from stationlake.llm.decontamination import drop_leaking
from stationlake.llm.quality import fit_quality, quality_score
from stationlake.llm.queries import GOOD_FROM, TOXIC_FROM, documents
from stationlake.llm.simhash import keep_one_per_group
from stationlake.llm.toxicity import fit_toxicity, toxicity_score
from stationlake.session import checkpoint_dir
from stationlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(docs["text"], model) >= GOOD_FROM)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't take for toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(docs["text"], model) < TOXIC_FROM)


def keep_different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=2)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = ranks_path()
    decoded = decode_documents(encode_documents(docs, path), path)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_clean),
    ("near duplicates", keep_different),
    ("decontamination", keep_unseen),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; what they keep is written to the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
