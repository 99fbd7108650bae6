"""Token ids of a corpus in binary files, with Elias-Fano coded document boundaries.

A file holds the documents of one range of ids:

    ids         all token ids, 2 or 4 bytes each, little-endian
    boundaries  where each document ends, Elias-Fano coded
    doc_ids     ascending document ids, less the smallest, Elias-Fano coded
    footer      counts and sizes, then the magic word

An Elias-Fano sequence takes about two bits per value besides the low bits,
``log2(range / count)`` each.  Its select structure finds the k-th value without
a table of 64-bit offsets, so any document can be read on its own.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import BATCH_BYTES, slices, strings
from lakecurate.llm.shared_files import new_file, open_file
from lakecurate.llm.tables import saved
from lakecurate.llm.text_units import LineEncoder, UnitEncoder, load_tokenizer
from lakecurate.session import Tables, scratch_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 2
MAGIC = b"TOKENEF1"
FOOTER = "<QQQqBQQ8s"  # documents, null ids, ids, least id, id bytes, boundary and id bytes, magic
SELECT_EVERY = 256
READ_DOCUMENTS = 16 * SELECT_EVERY  # whose boundaries a reader decodes at once
CACHE_BYTES = 200 << 20  # of encoded words in each Python worker


class EliasFano:
    """Ascending non-negative integers: low bits as they are, high parts in unary."""

    HEADER = struct.Struct("<QBQ")

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        # Byte of the high part that holds every 256th value.
        self._sampled = np.searchsorted(ones, np.arange(1, count + 1, SELECT_EVERY))
        self._before = ones[self._sampled] - np.bitwise_count(high[self._sampled]) if count else ones[:0]

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        low_bits = max(0, int(values[-1]) // count).bit_length() - 1 if count and int(values[-1]) >= count else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
                          .ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        return cls(count, low_bits, low, np.packbits(high, bitorder="little"))

    def select(self, k: int) -> int:
        """The k-th value, from 0."""
        return int(self.values(k, k + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """The values from number ``start`` to before ``stop``; only the bytes that hold them are decoded."""
        if start >= stop:
            return np.empty(0, np.int64)
        sample, last = start // SELECT_EVERY, (stop - 1) // SELECT_EVERY + 1
        first_byte = int(self._sampled[sample])
        last_byte = int(self._sampled[last]) + 1 if last < len(self._sampled) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[first_byte:last_byte], bitorder="little"))
        skipped = int(self._before[sample])
        places = 8 * first_byte + ones[start - skipped:stop - skipped] - np.arange(start, stop)
        bit, bits = start * self.low_bits, (stop - start) * self.low_bits
        low = np.unpackbits(self.low[bit // 8:(bit + bits + 7) // 8], bitorder="little")[bit % 8:bit % 8 + bits]
        return (places << self.low_bits) + low.reshape(stop - start, self.low_bits).astype(np.int64) @ (
            1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return self.HEADER.pack(self.count, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, size = cls.HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=cls.HEADER.size)
        return cls(count, low_bits, body[:size], body[size:])


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, uri: str):
        self._file = open_file(uri)
        self._file.seek(self._file.size() - struct.calcsize(FOOTER))
        self.documents, self.null_ids, self.ids, self.least, self._width, ends, doc_ids, magic = struct.unpack(
            FOOTER, self._file.read())
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        self._file.seek(self.ids * self._width)
        self.ends = EliasFano.from_bytes(self._file.read(ends))
        self._doc_ids = EliasFano.from_bytes(self._file.read(doc_ids))

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        """Ids of the documents from place ``start`` to before ``stop``."""
        nulls = min(max(self.null_ids - start, 0), stop - start)
        known = self._doc_ids.values(start + nulls - self.null_ids, stop - self.null_ids) if start + nulls < stop \
            else np.empty(0, np.int64)
        return [None] * nulls + (known + self.least).tolist()

    def read(self, start: int, end: int) -> np.ndarray:
        """Token ids from ``start`` to before ``end``, as unsigned 32-bit integers."""
        self._file.seek(start * self._width)
        return np.frombuffer(self._file.read((end - start) * self._width), f"<u{self._width}").astype("<u4")

    def document(self, place: int) -> np.ndarray:
        return self.read(self.ends.select(place - 1) if place else 0, self.ends.select(place))

    def close(self) -> None:
        self._file.close()


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[UnitEncoder, int]:
    """The vocabulary's encoder, loaded once in each Python worker, and the bytes an id takes."""
    tokenizer = load_tokenizer(path)
    return UnitEncoder(LineEncoder(tokenizer), CACHE_BYTES), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into files in ``folder``; returns the list of files.

    Ids ascend within a file and from file to file.  Rows without an id come
    first.  Each document ends with ``end_id``; a null text has no other id.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, width = _encoder(vocabulary)
        part = TaskContext.get().partitionId()
        uri = f"{folder}/part-{part:06d}.tokens"
        end, lengths, doc_ids, nulls = np.array([end_id], "<u4").tobytes(), [], [], 0
        batches = slices(batches, "text")
        first = next(batches, None)
        if first is None:
            return
        with new_file(uri) as out:
            while first is not None:
                texts = units.encode_all(strings(first, "text"))
                lengths.append(np.fromiter(map(len, texts), np.int64, len(texts)) // 4 + 1)
                own = first.column("doc_id").drop_null().to_numpy()
                nulls += len(texts) - len(own)
                doc_ids.append(own)
                out.write(np.frombuffer(end.join([*texts, b""]), "<u4").astype(f"<u{width}").tobytes())
                first = next(batches, None)
            ids = np.concatenate(doc_ids)
            least = int(ids[0]) if len(ids) else 0
            ends = np.cumsum(np.concatenate(lengths))
            coded = EliasFano.encode(ends).to_bytes(), EliasFano.encode(ids - least).to_bytes()
            out.write(b"".join(coded))
            out.write(struct.pack(FOOTER, len(ends), nulls, int(ends[-1]), least, width, *map(len, coded), MAGIC))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "uri": [uri], "ids": [int(ends[-1])]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, "part int, uri string, ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all documents before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for listed in batch.to_pylist():
                stored = TokenFile(listed["uri"])
                end = 0
                for block in range(0, stored.documents, READ_DOCUMENTS):
                    stop = min(block + READ_DOCUMENTS, stored.documents)
                    ends = np.append(end, stored.ends.values(block, stop))
                    doc_ids, low = pa.array(stored.doc_ids(block, stop), pa.int64()), 0
                    while low < stop - block:
                        start = int(ends[low])
                        high = max(low + 1, int(np.searchsorted(ends, start + BATCH_BYTES // 4, "right")) - 1)
                        end = int(ends[high])
                        ids = pa.Array.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(
                            (ends[low:high + 1] - start) * 4), pa.py_buffer(stored.read(start, end))])
                        yield pa.RecordBatch.from_arrays(
                            [doc_ids[low:high], pa.array(ends[low:high] + listed["before"], pa.int64()),
                             ids.cast(pa.binary())], ["doc_id", "start", "ids"])
                        low = high
                stored.close()

    # One small row per file, so a single window is enough; each file is then its own task's work.
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    count = max(1, files.count())
    placed = files.select("uri", before.alias("before"), (F.row_number().over(Window.orderBy("part")) - 1).alias("place"))
    return placed.repartitionByRange(count, "place").select("uri", "before").mapInArrow(
        read, "doc_id long, start long, ids binary")


def documents_as_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and report place, length and checksum as read back."""
    files = write_token_files(Tables(spark, tables_dir).read("documents"),
                              os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
                              scratch_dir(spark, "tokens"))
    return read_token_files(files).select(
        "doc_id", "start", F.expr("CAST(octet_length(ids) DIV 4 AS LONG)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
