"""Phrases whose words stand together more often than apart, counted without loss in quotient filters.

1. Texts are cut into words, and each chunk of words is stored as numbers into a
   list of its own distinct words.
2. Words that are frequent enough to be part of a phrase get an id.  Every chunk
   learns the ids of its words through a join, so no task holds the vocabulary.
3. Runs of two to four ids are packed into one number.  An invertible permutation
   spreads these numbers evenly; their high bits (the quotient) then only need to
   be stored as a bitmap of sorted slots, beside the rest of the bits (the
   remainder) and a small counter.  This is lossless and takes about a third of
   plain rows.
4. Filters are cut by their highest bits into shards, and each shard's sorted
   filters are merged into one.
5. What is frequent in a merged filter is a phrase.  Scores come from joins of
   phrases with their parts.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import map_texts, utf8
from lakecurate.llm.tables import saved
from lakecurate.session import Tables

LEAST = 30  # occurrences of a phrase
LONGEST = 4  # words
COVERED_PERCENT = 80  # a phrase goes if a longer one stands for so much of it
TOP_PHRASES = 2000  # listed for each language
CHUNK_WORDS = 1_500_000  # whose numbers a task holds before it writes them
CHUNKS_PER_FILE = 4  # which a task holds at once when it writes or reads them
SHARD_PHRASES = 1_000_000  # distinct runs of words that a task merges, about
CUT_BYTES = 4 << 20  # of a long text that are split into words at once
WORD_GROUPS = 4096  # within which ids ascend

_BREAK = re.compile(rb"[.,;:!?\n-\r]+")


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Words in order, with a lone dot for each break between pieces; a long text comes in several lists."""
    low = 0
    while low < len(text):
        cut = _BREAK.search(text, low + CUT_BYTES)
        high = cut.end() if cut else len(text)
        yield _BREAK.sub(b" . ", text[low:high].lower()).split()
        low = high


def word_chunks(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``chunk, lang, words, counts, codes``: the words of ``docs (lang, text)`` as places in ``words``.

    Place 0 is a break.  A chunk holds texts of one language.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = count(TaskContext.get().partitionId() << 32)
        held: dict[str, tuple[defaultdict[bytes, int], list[np.ndarray]]] = {}
        size = 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, (index, parts) in held.items():
                codes = np.concatenate(parts)
                rows = [pa.array([next(chunk)], pa.int64()), pa.array([lang], pa.string())]
                lists = (pa.array(list(index), pa.binary()).cast(pa.string()),
                         pa.array(np.bincount(codes, minlength=len(index)), pa.int64()), pa.array(codes))
                yield pa.RecordBatch.from_arrays(
                    rows + [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own) for own in lists],
                    ["chunk", "lang", "words", "counts", "codes"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch, "text")):
                if lang not in held:
                    numbers = count()
                    held[lang] = defaultdict(numbers.__next__), []
                    held[lang][0][b"."]
                index, parts = held[lang]
                for words in _words(text):
                    parts.append(np.fromiter(map(index.__getitem__, (*words, b".")), np.int32, len(words) + 1))
                    size += len(words)
                if size >= chunk_words:
                    yield from flushed()
                    held, size = {}, 0
        yield from flushed()

    own = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    return map_texts(own, numbered, "chunk long, lang string, words array<string>, counts array<long>, codes array<int>")


def frequent_words(chunks: DataFrame, least: int = LEAST) -> tuple[DataFrame, int]:
    """``chunk, place, id, lang, word, total, first`` of each chunk's frequent words, and the number of ids.

    Ids run from 1 over the words of all languages; ``first`` marks one row of each.
    """
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "own")) \
        .where("place > 0").select("chunk", "lang", "place", "own.words", "own.counts")
    grouped = listed.withColumn("group", F.pmod(F.xxhash64("lang", "words"), F.lit(WORD_GROUPS)))
    word = Window.partitionBy("group", "lang", "words")
    ranked = grouped.withColumn("total", F.sum("counts").over(word)).where(F.col("total") >= least) \
        .withColumn("rank", F.dense_rank().over(Window.partitionBy("group").orderBy("lang", "words"))) \
        .withColumn("first", F.row_number().over(word.orderBy("chunk")) == 1)
    ranked = saved(ranked, "frequent-words")
    sizes = ranked.where("first").groupBy("group").count()  # at most WORD_GROUPS rows
    before = F.coalesce(F.sum("count").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = ranked.join(F.broadcast(sizes.select("group", before.alias("before"))), "group").select(
        "chunk", "place", (F.col("before") + F.col("rank")).alias("id"), "lang", F.col("words").alias("word"), "total", "first")
    return found, sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]


class Packing:
    """Packs up to four ids into two halves of equal width and permutes them invertibly."""

    def __init__(self, ids: int):
        self.id_bits = max(1, int(ids).bit_length())
        if self.id_bits > 32:
            raise ValueError("ids take more than 32 bits")
        self.bits = 2 * self.id_bits

    def _mixed(self, half: np.ndarray, factor: int) -> np.ndarray:
        mixed = (half + np.uint64(1)) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)

    def pack(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        first, second, third, fourth = (own.astype(np.uint64) for own in ids)
        high, low = first << np.uint64(self.id_bits) | second, third << np.uint64(self.id_bits) | fourth
        low = low ^ self._mixed(high, 0xBF58476D1CE4E5B9)
        return high ^ self._mixed(low, 0x94D049BB133111EB), low

    def unpack(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        high = high ^ self._mixed(low, 0x94D049BB133111EB)
        low = low ^ self._mixed(high, 0xBF58476D1CE4E5B9)
        mask = np.uint64((1 << self.id_bits) - 1)
        return [half >> np.uint64(shift) & mask for half in (high, low) for shift in (self.id_bits, 0)]


def merged(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct numbers with the sum of their counts."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[:len(high)])
    return high[first], low[first], np.add.reduceat(counts[order], first) if len(first) else counts


class QuotientFilter:
    """Sorted permuted numbers with counters, as bytes.

    The upper bits of a number choose one of as many slots as there are entries.
    A bitmap holds a 0 for each slot and a 1 for each entry in it; the other bits
    are stored whole.  Counters take a byte, and larger ones follow in a list.
    """

    HEADER = struct.Struct("<QBQ")  # entries, bits of the slot, large counters

    @staticmethod
    def _trimmed(values: np.ndarray, bits: int) -> bytes:
        return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(bits + 7) // 8].tobytes()

    @staticmethod
    def _widened(data: memoryview, entries: int, bits: int) -> np.ndarray:
        wide = np.zeros((entries, 8), np.uint8)
        width = (bits + 7) // 8
        wide[:, :width] = np.frombuffer(data, np.uint8, entries * width).reshape(entries, width)
        return wide.view("<u8").ravel()

    @classmethod
    def to_bytes(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, high_bits: int, low_bits: int) -> bytes:
        """``high`` has ``high_bits`` left below those that chose the shard."""
        slot_bits = min(high_bits, len(high).bit_length())
        rest_bits = high_bits - slot_bits
        slot = (high >> np.uint64(rest_bits)).astype(np.int64)
        bitmap = np.zeros((1 << slot_bits) + len(high), np.uint8)
        bitmap[slot + np.arange(len(high))] = 1
        large = counts[counts >= 255]
        return b"".join([
            cls.HEADER.pack(len(high), slot_bits, len(large)), np.packbits(bitmap).tobytes(),
            cls._trimmed(high & np.uint64((1 << rest_bits) - 1), rest_bits), cls._trimmed(low, low_bits),
            np.minimum(counts, 255).astype(np.uint8).tobytes(), large.astype("<i8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes, high_bits: int, low_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries, slot_bits, large = cls.HEADER.unpack_from(data)
        rest_bits = high_bits - slot_bits
        view, place = memoryview(data), cls.HEADER.size
        size = ((1 << slot_bits) + entries + 7) // 8
        slot = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, size, place))) - np.arange(entries)
        place += size
        high = cls._widened(view[place:], entries, rest_bits) | slot.astype(np.uint64) << np.uint64(rest_bits)
        place += entries * ((rest_bits + 7) // 8)
        low = cls._widened(view[place:], entries, low_bits)
        place += entries * ((low_bits + 7) // 8)
        counts = np.frombuffer(data, np.uint8, entries, place).astype(np.int64)
        counts[counts == 255] = np.frombuffer(data, "<i8", large, place + entries)
        return high, low, counts


def phrase_filters(chunks: DataFrame, words: DataFrame, packing: Packing, shard_bits: int) -> DataFrame:
    """``shard, filter``: counted runs of two to four frequent words, from each chunk."""
    high_bits = packing.bits - shard_bits

    def filters_of(runs: list[np.ndarray]) -> list[tuple[int, bytes]]:
        """A filter for each shard that runs of one length fall into."""
        high, rest = packing.pack(runs)
        high, rest, counts = merged(high, rest, np.ones(len(high), np.int64))
        # A shift by all 64 bits is undefined, and a single shard takes everything.
        shards = high >> np.uint64(high_bits) if shard_bits else np.zeros(len(high), np.uint64)
        cuts = np.searchsorted(shards, np.arange((1 << shard_bits) + 1, dtype=np.uint64))
        high &= np.uint64((1 << high_bits) - 1)
        return [(shard, QuotientFilter.to_bytes(high[a:b], rest[a:b], counts[a:b], high_bits, packing.bits))
                for shard, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, known = (batch.column(name)[row].values.to_numpy() for name in ("codes", "known"))
                table = np.zeros(int(codes.max()) + 1, np.uint32)
                table[known >> 32] = known & 0xFFFFFFFF
                ids = np.concatenate([table[codes], np.zeros(LONGEST, np.uint32)])
                for low in range(0, len(codes), CHUNK_WORDS):
                    size = min(CHUNK_WORDS, len(codes) - low)
                    runs = [ids[low + place:low + place + size] for place in range(LONGEST)]
                    whole = runs[0] > 0
                    for length in range(2, LONGEST + 1):
                        whole &= runs[length - 1] > 0
                        found = filters_of([own[whole] if place < length else np.zeros(1, np.uint32)
                                            for place, own in enumerate(runs)])
                        if found:
                            yield pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip(
                                zip(*found), (pa.int32(), pa.binary()))], ["shard", "filter"])

    known = words.groupBy("chunk").agg(F.collect_list(
        F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("id"))).alias("known"))
    return map_texts(chunks.select("chunk", "codes").join(known.hint("merge"), "chunk").select("codes", "known"), counted,
                     "shard int, filter binary")


def frequent_phrases(filters: DataFrame, packing: Packing, shard_bits: int, least: int = LEAST) -> DataFrame:
    """``ids, a``: the runs of words that stand ``least`` times or more, from the merged filters of each shard."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high_bits, shard, held = packing.bits - shard_bits, None, []

        def phrases() -> pa.RecordBatch:
            high, low, counts = merged(*(np.concatenate(own) for own in zip(*held)))
            kept = counts >= least
            high = high[kept] | np.uint64((shard or 0) << high_bits)
            ids = np.stack(packing.unpack(high, low[kept]), axis=1).astype(np.int64)
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((ids > 0).sum(axis=1))]), pa.int32()),
                                         pa.array(ids[ids > 0])), pa.array(counts[kept])], ["ids", "a"])

        for batch in batches:
            for own, data in zip(batch.column("shard").to_pylist(), batch.column("filter").to_pylist()):
                if own != shard and held:
                    yield phrases()
                    held = []
                shard = own
                held.append(QuotientFilter.from_bytes(data, high_bits, packing.bits))
        if held:
            yield phrases()

    return map_texts(filters.repartition(1 << shard_bits, "shard").sortWithinPartitions("shard"), merge,
                     "ids array<long>, a long")


def scored_phrases(phrases: DataFrame, words: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``ids, a, l, r, score`` of the phrases that no longer one stands for.

    ``phrases (ids, a)`` holds every frequent phrase and ``words (id, total)`` every
    frequent word, so the parts of a phrase are always among them.
    """
    parts = saved(phrases.unionByName(words.select(F.array("id").alias("ids"), F.col("total").alias("a"))), "phrase-parts")
    cut = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    first = parts.select(F.col("ids").alias("first"), F.col("a").alias("l"))
    rest = parts.select(F.col("ids").alias("rest"), F.col("a").alias("r"))
    wide = [F.col(name).cast("decimal(20,0)") for name in ("l", "r")]
    scored = cut.withColumn("first", F.expr("slice(ids, 1, k)")).withColumn("rest", F.expr("slice(ids, k + 1, size(ids) - k)")) \
        .join(first, "first").join(rest, "rest") \
        .withColumn("sum", wide[0] + wide[1]) \
        .withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0))) DIV sum")) \
        .groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where("size(ids) > 2").select(F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))"))
        .alias("ids")).groupBy("ids").agg(F.max("longer").alias("longer"))
    covered = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered_percent
    return scored.join(longer, "ids", "left").where(F.col("longer").isNull() | ~covered).select(
        "ids", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, top: int = TOP_PHRASES, least: int = LEAST, chunk_words: int = CHUNK_WORDS,
                 shard_phrases: int = SHARD_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language in ``docs (lang, text)``.

    A phrase has two to four words without punctuation or a line break between
    them and stands ``a`` times; ``l`` and ``r`` count the two parts of its weakest
    cut, ``score`` is two million times ``a / (l + r)`` and ``n`` counts all words of
    the language.  Ties go to the more frequent phrase, then the first in byte
    order.  Null and empty texts have no words, a null language is ``und``, and
    repeated rows count each time.
    """
    chunks = saved(word_chunks(docs, chunk_words), "word-chunks", CHUNKS_PER_FILE)
    totals = chunks.groupBy("lang").agg(F.sum(F.expr(
        "aggregate(slice(counts, 2, size(counts)), 0L, (total, own) -> total + own)")).alias("n"))
    words, ids = frequent_words(chunks, least)
    packing = Packing(ids)
    shards = sum(row["n"] for row in totals.select("n").collect()) // shard_phrases  # a row per language
    shard_bits = min(shards.bit_length(), packing.bits - 1)
    filters = phrase_filters(chunks, words, packing, shard_bits)
    phrases = saved(frequent_phrases(filters, packing, shard_bits, least), "frequent-phrases")
    known = words.where("first").select("id", "lang", "word", "total")
    scored = saved(scored_phrases(phrases, known), "scored-phrases")
    spelt = scored.select("*", F.posexplode("ids").alias("place", "id")).join(known.select("id", "lang", "word"), "id") \
        .groupBy("ids", "a", "l", "r", "score", "lang").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda own: own["word"]), " ")
            .alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(F.broadcast(totals), "lang").select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
            F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(Tables(spark, tables_dir).read("documents"))
