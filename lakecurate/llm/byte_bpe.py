"""Byte-level BPE encoding and decoding with numpy matrices.

Words of similar length share a padded matrix of token ids.  In each round
every row merges its leftmost pair of minimum rank; pair ranks come from a hash
table over (left id, right id), and rows without a pair left leave the matrix.
A word of thousands of bytes would need thousands of rounds, so such a word is
merged on its own: one round joins every occurrence of the minimum-rank pair
where that provably gives what one merge at a time gives.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import map_texts, slices, strings
from lakecurate.llm.text_units import SPLIT_PATTERN, UnitEncoder
from lakecurate.session import Tables

NO_RANK = np.int32(2**31 - 1)
WIDEST = 512  # bytes; longer words are merged on their own
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


class PairTable:
    """Open-addressing hash table from (left id, right id) to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = max(4, int(len(merged) * 4).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, NO_RANK, np.int32)
        self._probes = 0
        keys = (left.astype(np.int64) << 32) | right
        while len(keys):
            slots = self._slot(keys, self._probes)
            _, first = np.unique(slots, return_index=True)
            first = first[self._keys[slots[first]] < 0]
            self._keys[slots[first]] = keys[first]
            self._merged[slots[first]] = merged[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, merged = keys[rest], merged[rest]
            self._probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self._bits)).astype(np.int64) + probe) & ((1 << self._bits) - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id, which is also the rank, of each pair; NO_RANK where there is none."""
        keys = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        found = np.full(keys.shape, NO_RANK, np.int32)
        for probe in range(self._probes):
            slots = self._slot(keys, probe)
            np.copyto(found, self._merged[slots], where=self._keys[slots] == keys)
        return found


def read_ranks(path: str) -> dict[bytes, int]:
    """Bytes and id of every token of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes with a byte-level vocabulary whose ids are merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank)
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks]
        self._pairs = PairTable(*np.array(pairs or np.empty((0, 3)), np.int32).T)
        self._split = regex.compile(SPLIT_PATTERN)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        return cls(read_ranks(path))

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of each unit; every match of the split pattern is merged separately."""
        split = [self._split.findall(unit) for unit in units]
        words = list(set().union(*split))
        ids = dict(zip(words, self.merge([word.encode() for word in words])))
        return [b"".join(map(ids.__getitem__, parts)) for parts in split]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit bytes."""
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for width in (2, 4, 6, 8, 12, 16, 32, 64, 128, WIDEST):
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            step = max(1, (1 << 20) // width)
            for start in range(0, len(rows), step):
                self._merge_bucket(words, rows[start:start + step], lengths, width, out)
            low = width
        for row in np.flatnonzero(lengths > WIDEST):
            out[row] = self._merge_long(words[row])
        return out

    def _merge_bucket(self, words: list[bytes], rows: np.ndarray, lengths: np.ndarray, width: int,
                      out: list[bytes]) -> None:
        joined = np.frombuffer(b"".join([words[row].ljust(width, b"\0") for row in rows]), np.uint8)
        columns = np.arange(width)
        ids = self._byte_ids[joined].reshape(-1, width)
        ids[columns >= lengths[rows][:, None]] = -1
        ranks = np.full(ids.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self._pairs.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost, where several pairs share the minimum
            every = np.arange(len(rows))
            best = ranks[every, at]
            done = best == NO_RANK
            if done.any():
                counts = (ids[done] >= 0).sum(axis=1)
                flat = ids[done][columns < counts[:, None]].astype("<u4").tobytes()
                ends = np.cumsum(counts) * 4
                for row, end, count in zip(rows[done].tolist(), ends.tolist(), counts.tolist()):
                    out[row] = flat[end - 4 * count:end]
                keep = ~done
                rows, ids, ranks, at, best = rows[keep], ids[keep], ranks[keep], at[keep], best[keep]
                every = np.arange(len(rows))
                if not len(rows):
                    return
            moved = columns[:-1] > at[:, None]
            np.copyto(ids[:, :-1], ids[:, 1:].copy(), where=moved)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=moved)
            ids[:, -1] = -1
            ranks[:, -1] = NO_RANK
            ids[every, at] = best
            following = np.minimum(at + 1, width - 1)
            ranks[every, at] = np.where(at + 1 < width, self._pairs.rank(best, ids[every, following]), NO_RANK)
            inner = np.flatnonzero(at > 0)
            before = at[inner] - 1
            ranks[inner, before] = self._pairs.rank(ids[inner, before], best[inner])

    def _merge_long(self, word: bytes) -> bytes:
        ids = self._byte_ids[np.frombuffer(word, np.uint8)]
        while len(ids) > 1:
            ranks = self._pairs.rank(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_RANK:
                break
            at = np.flatnonzero(ranks == best)
            # In a run of overlapping pairs, merging from the left takes every other one.
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            padded = np.concatenate([[-1], ids, [-1]]).astype(np.int32)
            merged = np.full(len(at), best, np.int32)
            beside = [self._pairs.rank(padded[at], merged), self._pairs.rank(merged, padded[at + 3]),
                      self._pairs.rank(merged[:1], merged[:1])]
            if min(ranks.min() for ranks in beside) < best:
                at = at[:1]  # a new pair would come before the other occurrences
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(path: str) -> UnitEncoder:
    """Loaded once in each Python worker, as is the decoder's table."""
    return UnitEncoder(ByteBpe.from_file(path).encode_units, cache_bytes=32 << 20)


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids as little-endian unsigned 32-bit bytes.

    A null text counts as empty and has no ids.  Special tokens' strings are
    ordinary text.  There is one row for each row of ``docs``, repeated rows
    and null ids included; other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _encoder(rank_file)
        for batch in slices(batches, "text"):
            ids = pa.array(units.encode_all(strings(batch, "text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, to ``doc_id`` and ``ids``; null ids count as none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(rank_file)
        for batch in slices(batches, "ids"):
            decoded = pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                                for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return map_texts(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, decoded binary")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode the ids, and report counts and digests per document."""
    return decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "doc_id",
        F.expr("CAST(octet_length(ids) DIV 4 AS LONG)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return round_trip(Tables(spark, tables_dir).read("documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
