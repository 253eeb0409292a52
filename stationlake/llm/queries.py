"""Jobs over the text tables of a folder, each a function of (spark, input_dir).

`input_dir` holds documents (doc_id, text), labels (doc_id, quality, toxic) and benchmark
(item_id, text) as Parquet. The jobs that need a tokenizer read the folder that
TOKENIZER_DIR names. Where the input has to be brought into shape first, the function takes it
as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import chat, minhash
from stationlake.llm.byte_bpe import decode_documents, encode_documents, ranks_path
from stationlake.llm.decontamination import find_leaks
from stationlake.llm.lexical_search import search
from stationlake.llm.licenses import scan_licenses
from stationlake.llm.middles import move_middles, restore_text
from stationlake.llm.piece_bpe import decode_pieces, encode_pieces, model_path
from stationlake.llm.quality import fit_quality, quality_score
from stationlake.llm.simhash import simhash_groups
from stationlake.llm.token_spans import line_token_counts
from stationlake.llm.toxicity import fit_toxicity, toxicity_score
from stationlake.sources.tables import read_table

#: Scores from which on a text counts as good, or as toxic.
GOOD_FROM = 0.3
TOXIC_FROM = 0.3


def documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents")


def _fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(documents(spark, input_dir))


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(documents(spark, input_dir), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return line_token_counts(documents(spark, input_dir), ranks_path())


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = ranks_path()
    decoded = decode_documents(encode_documents(documents(spark, input_dir), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled rows is held out."""
    docs, held_out = documents(spark, input_dir), _fold(5) == 0
    model = fit_quality(docs, read_table(spark, input_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity score of every document; a fourth of the labelled rows is held out."""
    docs, held_out = documents(spark, input_dir), _fold(4) == 2
    model = fit_toxicity(docs, read_table(spark, input_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def edited_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, with how much they are alike.

    `texts` has text, edited_text and next_text beside columns that stay.
    """
    names = {"text": "fingerprint", "edited_text": "edited_fingerprint", "next_text": "next_fingerprint"}
    alike = {"near_edited": ("text", "edited_text"), "near_next": ("text", "next_text")}
    return minhash.add_fingerprints(texts, names, alike).drop("next_fingerprint")


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items."""
    return find_leaks(documents(spark, input_dir), read_table(spark, input_dir, "benchmark"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests of rendered conversations, read back from the rendered text."""
    turns = chat.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return (chat.format_conversations(events)
            .select("conv_id", turns.alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    "formatted_chars"))


def fill_in_middles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle text, and of the text rebuilt from it."""
    moved = move_middles(documents(spark, input_dir), seed=42)
    restored = restore_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def ranked_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return search(documents(spark, input_dir), read_table(spark, input_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    path = model_path()
    decoded = decode_pieces(encode_pieces(documents(spark, input_dir), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", "n_tokens", F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
