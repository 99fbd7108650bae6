"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
a document's word shingles.  Two fingerprints that differ in at most three bits
differ in at most one bit within one of their two halves.  So each half is
looked up with itself and with every one-bit change of it, and the whole
distance of what the tables return is then verified.  Equal fingerprints are
grouped first: copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import map_texts, slices, utf8
from lakecurate.llm.components import connected_components
from lakecurate.llm.tables import saved
from lakecurate.session import Tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HALF_BITS = 32


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: ASCII letters lower-cased, words cut at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    if len(words) <= shingle_words:
        hashes = [digest(b" ".join(words), seed)]
    else:
        shingles = zip(*(words[start:] for start in range(shingle_words)))
        hashes = [digest(shingle, seed) for shingle in map(b" ".join, shingles)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    major = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(major, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` for every row of ``docs (doc_id, text)``; a text without words has 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.array([text_fingerprint(text, shingle_words) for text in utf8(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), hashed, "doc_id long, bits long")


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: ids of distinct fingerprints ``(node, bits)`` that differ in at most ``max_distance`` bits.

    With two halves the search is complete up to a distance of three.
    """
    if max_distance > 3:
        raise ValueError("two halves find distances of up to 3")
    halves = prints.select("node", "bits", F.posexplode(F.array(
        F.shiftrightunsigned("bits", HALF_BITS), F.col("bits").bitwiseAND(F.lit(2**HALF_BITS - 1)))).alias("half", "key"))
    # Of two halves that differ in one bit, the one without it looks the other up.
    ball = F.expr(f"""concat(array(key), transform(
        filter(sequence(0, {HALF_BITS - 1}), bit -> (key & shiftleft(1L, bit)) = 0),
        bit -> key | shiftleft(1L, bit)))""")
    looked_up = halves.select("half", F.col("key").alias("own"), F.explode(ball).alias("key"),
                              F.col("node").alias("a"), F.col("bits").alias("a_bits"))
    stored = halves.select("half", "key", F.col("node").alias("b"), F.col("bits").alias("b_bits"))
    near = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= max_distance
    once = (F.col("own") != F.col("key")) | (F.col("a") < F.col("b"))
    return looked_up.join(stored, ["half", "key"]).where(near & once).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs (doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  Null,
    empty and blank texts share the fingerprint 0 and are linked like others.  A
    row without an id links nothing and has a null component.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")),
                     "distinct-fingerprints")
    components = connected_components(close_pairs(distinct, max_distance))
    grouped = saved(distinct.join(components, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return prints.join(grouped, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group.

    Of rows that share that id one stays; rows without an id all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    kept = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), (F.count("*") > 1).alias("repeated")) \
        .where("first").drop("first")
    own = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")).select("doc", "doc.doc_id")
    found = own.join(saved(kept, "kept-documents"), "doc_id")
    once = found.where("NOT repeated").unionByName(found.where("repeated").dropDuplicates(["doc_id"]))
    return once.select("doc").unionByName(own.where("doc_id IS NULL").select("doc")).select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(Tables(spark, tables_dir).read("documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
