"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Candidates come from the ring form of the pigeonhole rule. A fingerprint is cut into one segment
more than the allowed bits and the segments are read as a ring. If two fingerprints differ in at
most `max_bits` bits, some segment starts a chain in which the first k segments together differ in
at most k * max_bits / segments bits, for every k. So the first segment is equal and the second
differs in one bit at most, which leaves one of its halves equal: both serve as the join key, and
the rest of the chain is checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import connected_components
from stationlake.session import cut_lineage

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and ASCII white space parts words. A text of fewer words than a shingle
    counts as one shingle; one without words gets zero. A bit is set if over half the XXH64
    hashes (seed 42) of the space-joined shingles have it set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(len(words) - shingle_words + 1, 1)
    starts, ends = starts[:count], ends[-count:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, count, SHINGLES_AT_ONCE):
        spans = zip(starts[i:i + SHINGLES_AT_ONCE].tolist(), ends[i:i + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, *kept: str) -> DataFrame:
    """doc_id and its 64-bit fingerprint as a signed bigint, with the bigint columns `kept`, one row per row of `docs`."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64()), *batch.columns[2:]],
                                             ["doc_id", "fingerprint", *kept])

    return docs.select(F.col("doc_id").cast("long"), "text", *kept).mapInArrow(
        of_batches, ", ".join(f"{name} long" for name in ("doc_id", "fingerprint", *kept)))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Shift and width of each of max_bits + 1 segments, as even as they come."""
    edges = [round(k * BITS / (max_bits + 1)) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _part(value: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1))


def _chain_keys(value: Column, max_bits: int) -> Column:
    """Join keys: a segment with either half of the segment after it."""
    segments = _segments(max_bits)
    keys = []
    for k, (shift, width) in enumerate(segments):
        after, span = segments[(k + 1) % len(segments)]
        half = span // 2
        for n, (s, w) in enumerate(((after, half), (after + half, span - half))):
            keys.append(F.xxhash64(F.lit(2 * k + n), _part(value, shift, width), _part(value, s, w)))
    return F.array(*keys)


def _within_budgets(difference: Column, max_bits: int) -> Column:
    """Whether some chain of segments keeps within its share of the allowed bits at every length."""
    segments = _segments(max_bits)
    m = len(segments)
    counts = [F.bit_count(_part(difference, shift, width)) for shift, width in segments]
    any_chain = F.lit(False)
    for start in range(m):
        total, chain = F.lit(0), F.lit(True)
        for length in range(1, m + 1):
            total = total + counts[(start + length - 1) % m]
            chain = chain & (total <= length * max_bits // m)
        any_chain = any_chain | chain
    return any_chain


def close_pairs(values: DataFrame, max_bits: int, crowd: int = BITS) -> DataFrame:
    """Links between different fingerprints at most `max_bits` bits apart.

    `values` has one row per distinct fingerprint. Keys shared by up to `crowd` fingerprints are
    joined pair by pair. Where more share a key, its fingerprints are instead sent to every value
    within half of `max_bits` bits of them: two that are close enough meet at a value halfway, all
    that meet there are close enough, and one link from each to the smallest joins them. So a dense
    group costs work in proportion to its size, and either way the components are exact.
    Returns columns u and v.
    """
    keyed = values.select("fingerprint", F.explode(_chain_keys(F.col("fingerprint"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(keyed.join(sizes, "key").select("fingerprint", "key", "size"))

    few = shared.where(F.col("size") <= crowd)
    difference = F.col("u").bitwiseXOR(F.col("v"))
    pairs = (few.select("key", F.col("fingerprint").alias("u"))
             .join(few.select("key", F.col("fingerprint").alias("v")), "key").where("u < v")
             .where(_within_budgets(difference, max_bits)).where(F.bit_count(difference) <= max_bits)
             .select("u", "v"))

    flips = [F.lit(1 << k if k < BITS - 1 else -(1 << k)).cast("long") for k in range(BITS)]
    met = shared.where(F.col("size") > crowd).select("fingerprint").distinct().withColumn("middle", F.col("fingerprint"))
    for _ in range(max_bits // 2):
        near = F.array("middle", *(F.col("middle").bitwiseXOR(flip) for flip in flips))
        met = met.select("fingerprint", F.explode(near).alias("middle"))
    hubs = met.groupBy("middle").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    stars = hubs.select(F.array_min("members").alias("u"), F.explode("members").alias("v")).where("u != v")
    return pairs.unionByName(stars)


def _with_roots(values: DataFrame, max_bits: int) -> DataFrame:
    """`values`, one row per distinct fingerprint, with the fingerprint that stands for the group as root."""
    if not max_bits:
        return values.withColumn("root", F.col("fingerprint"))
    roots = connected_components(close_pairs(values.select("fingerprint"), max_bits))
    return (values.join(roots.withColumnRenamed("u", "fingerprint"), "fingerprint", "left")
            .withColumn("root", F.coalesce("root", "fingerprint")))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group of near duplicates of every document.

    `docs` needs doc_id and text; other columns are ignored. Documents whose fingerprints differ in
    at most `max_bits` bits (an even number) are linked, and linked documents form a group. Returns doc_id,
    fingerprint (bigint) and component_id, the smallest doc_id of the group. Texts without words
    all have fingerprint zero and so form one group. Repeated rows each return a row. A null
    doc_id is never a group's number while another member has one.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    prints = cut_lineage(fingerprints(docs, shingle_words))
    values = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    grouped = _with_roots(values, max_bits)
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(least, "root"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    It is the row with the smallest doc_id, or one without a doc_id if the group has no other. Of several
    texts under that doc_id one is chosen by its hash, and of rows that repeat both any one stays.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    prints = cut_lineage(fingerprints(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), shingle_words, "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_key")).alias("first")
    values = cut_lineage(prints.groupBy("fingerprint").agg(first))
    heads = _with_roots(values, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_key")
    rows = prints.groupBy("doc_id", "text_key").agg((F.count("*") > 1).alias("repeated"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    kept = cut_lineage(rows.join(heads.toDF("kept_id", "kept_key"), same).select("kept_id", "kept_key", "repeated"))

    match = docs["doc_id"].cast("long").eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_key"])
    once = docs.join(kept.where("not repeated"), match, "left_semi")
    row = F.struct(*(docs[name] for name in docs.columns)).alias("row")
    repeated = docs.join(kept.where("repeated"), match).select(row, kept["kept_id"], kept["kept_key"]).dropDuplicates(["kept_id", "kept_key"])
    return once.unionByName(repeated.select("row.*"))
