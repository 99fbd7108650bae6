"""Align the tokens that two tokenizers make of the same text, by coalescing byte intervals.

Every token covers an interval of the text's bytes.  The intervals of both
tokenizers are sorted by start; where a start reaches the greatest end so far,
both have ended a token and a new group begins.  Inside a group the tokens
overlap, so it is the smallest piece of text that both cut at its borders.

Tokens that end together are linked.  How often a pair of ids is linked in the
whole corpus tells which ids stand for the same text.  One of two linked tokens
ends with the other's bytes, so there are at most as many pairs as the two
vocabularies hold bytes, however large the corpus is: their counts fit in every
task.

Neither tokenizer joins a visible character with a blank behind it, so groups
end there, and each distinct piece between such places is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakecurate.llm.arrow_batches import map_texts, slices, strings
from lakecurate.llm.tables import saved
from lakecurate.llm.text_units import LATIN, WHITE, LineEncoder, UnitCache, load_tokenizer
from lakecurate.session import Tables

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CACHE_BYTES = 80 << 20  # of aligned pieces in each Python worker
ALIGNED_PIECES = 4_000  # at once, which take some megabytes
SLICE_BYTES = 512 << 10  # of texts whose pieces a worker holds at once
COUNTED_LINKS = 4 << 20  # that a task counts before it passes them on

# Parts that the split pattern keeps whole: a word with the blank before it, and signs (an apostrophe may begin an ending).
_WORD = re.compile(rf"( ?[{LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")
_PIECE = re.compile(rf" +[^ ]*+(?:(?<=[{WHITE}])(?<! ) +[^ ]*+)*+")


# The groups of a piece of text as ``a1,a2|b1;a3|b2``, its links, and the numbers of tokens on either side.  The garbage
# collector passes over plain tuples of such values, of which a cache holds very many.
type Alignment = tuple[str, bytes, int, int]

_MARKS = ",|;\n"  # what stands before an id: of the same side, of the other side, of a new group, of a new piece


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Group number of each interval; ``start`` ascends, and groups break where it reaches the greatest end so far."""
    reached = np.maximum.accumulate(end)
    return np.cumsum(np.concatenate([[False], start[1:] >= reached[:-1]]))


class Aligner:
    """Aligns distinct pieces of text under a byte-level and a piece vocabulary."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        tokenizer = load_tokenizer(byte_vocabulary)
        self._encode_bytes = LineEncoder(tokenizer)
        self._pieces = SentencePieceProcessor(model_file=piece_vocabulary)
        self._model = tokenizer.model
        alphabet = _byte_alphabet()
        self._shown = {byte: character for character, byte in alphabet.items()}
        self._a_bytes = [bytes(map(alphabet.__getitem__, tokenizer.id_to_token(i))) if i in range(
            tokenizer.get_vocab_size(with_added_tokens=False)) else b"" for i in range(tokenizer.get_vocab_size())]
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the piece vocabulary joins words, so texts can't be aligned piece by piece")
        self._b_bytes = [bytes([int(name[1:-1], 16)]) if self._pieces.is_byte(i) else
                         name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self._blank = self._pieces.piece_to_id("▁")
        self._lengths = [np.array(list(map(len, known))) for known in (self._a_bytes, self._b_bytes)]
        # Each id as it is written in groups, behind each of the marks.
        self._written = np.array([[f"{mark}{i}" for i in range(max(len(self._a_bytes), len(names)))] for mark in _MARKS], "S")
        self.b_ids = len(names)

    def _model_ids(self, part: str) -> list[int]:
        return [token.id for token in self._model.tokenize(part.encode().decode("latin-1").translate(self._shown))]

    def _byte_ids(self, pieces: Sequence[str]) -> list[list[int]]:
        """Ids of the byte-level tokenizer; words go to its model without being split first, which takes most of the time."""
        words = list(map(_WORD.fullmatch, pieces))
        signs = {own: self._model_ids(own) for own in {word[2] for word in words if word}}
        others = iter(self._encode_bytes([piece for piece, word in zip(pieces, words) if not word]))
        return [self._model_ids(word[1]) + signs[word[2]] if word else np.frombuffer(next(others), "<u4").tolist()
                for word in words]

    def _tokens(self, pieces: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all pieces in a row and how many each piece has, on both sides.

        The piece tokenizer puts a blank before a text, so each piece goes without its own.
        """
        b_ids = [ids or [self._blank] for ids in self._pieces.encode([piece[1:] for piece in pieces], num_threads=1)]
        return [(np.fromiter(chain.from_iterable(ids), np.int64), np.array(list(map(len, ids))))
                for ids in (self._byte_ids(pieces), b_ids)]

    def _texts(self, side: int, ids: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        """The bytes that the tokens of each piece stand for."""
        line = b"".join(map((self._a_bytes, self._b_bytes)[side].__getitem__, ids.tolist()))
        ends = np.cumsum(self._lengths[side][ids])[np.cumsum(counts) - 1].tolist()
        return (line[low:high] for low, high in pairwise([0, *ends]))

    def align(self, pieces: Sequence[str]) -> list[Alignment | None]:
        """The alignment of each piece, all of which start with a blank; None where the tokens' bytes aren't the text's."""
        tokens = self._tokens(pieces)
        whole = np.array([a == b == text.encode() for text, a, b in zip(
            pieces, *(self._texts(side, *own) for side, own in enumerate(tokens)))])
        found: list[Alignment | None] = [None] * len(pieces)
        if not whole.any():
            return found
        # The kept pieces stand one after another on a line of bytes.
        ids = [own[np.repeat(whole, counts)] for own, counts in tokens]
        a_counts, b_counts = (counts[whole] for _, counts in tokens)
        lengths = [self._lengths[side][own] for side, own in enumerate(ids)]
        end = list(map(np.cumsum, lengths))
        together, a_last, b_last = np.intersect1d(*end, assume_unique=True, return_indices=True)
        links = (ids[0][a_last] * self.b_ids + ids[1][b_last]).astype("<i8").tobytes()
        link_cuts = 8 * np.searchsorted(together, end[0][np.cumsum(a_counts) - 1], "right")

        # Both sides are in order already, which a stable sort merges.
        side = np.repeat([0, 1], list(map(len, ids)))
        ids, end, lengths = map(np.concatenate, (ids, end, lengths))
        start = end - lengths
        order = np.argsort(start, kind="stable")
        group = np.empty(len(order), np.int64)
        group[order] = coalesce(start[order], end[order])
        order = np.argsort(2 * group + side, kind="stable")
        side, group = side[order], group[order]
        marks = np.where(np.diff(group, prepend=-1) > 0, 2, np.where(np.diff(side, prepend=0) > 0, 1, 0))
        marks[np.cumsum(a_counts + b_counts)[:-1]] = marks[0] = 3
        texts = self._written[marks, ids[order]].tobytes().translate(None, b"\0").decode().split(_MARKS[3])[1:]
        for place, text, (low, high), *counts in zip(np.flatnonzero(whole).tolist(), texts, pairwise([0, *link_cuts.tolist()]),
                                                     a_counts.tolist(), b_counts.tolist()):
            found[place] = (text, links[low:high], *counts)
        return found


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_vocabulary: str) -> tuple[Aligner, UnitCache[Alignment | None]]:
    """The aligner and its cache, loaded once in each Python worker."""
    aligner = Aligner(byte_vocabulary, piece_vocabulary)
    return aligner, UnitCache(lambda pieces: chain.from_iterable(map(aligner.align, batched(pieces, ALIGNED_PIECES))),
                              lambda own: 250 + len(own[0]) + len(own[1]) if own else 0, CACHE_BYTES)


def align_texts(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, digests: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for every row of ``docs (doc_id, text)``.

    The byte-level tokenizer (A) takes a blank and the text, the piece tokenizer
    (B) the text, before which it puts a blank itself.  ``groups`` reads
    ``a1,a2|b1;a3|b2``, and with ``digests`` it is the SHA-256 of that, which spares
    passing on more than the text itself.  ``links`` holds ``a * number of B ids + b``
    for each two tokens that end together, as 64-bit integers.  Null and empty
    texts, and those that B does not keep byte by byte, have no tokens.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, cache = _aligner(byte_vocabulary, piece_vocabulary)
        for batch in slices(batches, "text", SLICE_BYTES):
            split = [_PIECE.findall(" " + text) if text else [] for text in strings(batch, "text")]
            known = cache.values_of(split)
            groups, links, counts = [], [], []
            for pieces in split:
                own = list(map(known.__getitem__, pieces))
                if not own or None in own:
                    own = [("", b"", 0, 0)]
                texts, linked, a_tokens, b_tokens = zip(*own)
                written = ";".join(texts)
                groups.append(sha256(written.encode()).hexdigest() if digests and written else written)
                links.append(b"".join(linked))
                # Both sides end each group with one token, so it has one link.
                counts.append((sum(a_tokens), sum(b_tokens), len(links[-1]) // 8))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in zip(*counts)), pa.array(groups, pa.string()),
                 pa.array(links, pa.binary())], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), aligned,
                     "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def _numbers(links: pa.BinaryArray) -> np.ndarray:
    """The 64-bit integers in all rows of a column."""
    return np.frombuffer(b"".join(links.to_pylist()), "<i8")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, count`` over all rows of ``aligned (links)``; tasks count before they pass rows on."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flushed() -> pa.RecordBatch:
            links, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])

        for batch in batches:
            held.append(_numbers(batch.column("links")))
            size += len(held[-1])
            if size >= COUNTED_LINKS:
                yield flushed()
                held, size = [], 0
        if size:
            yield flushed()

    return aligned.select("links").mapInArrow(counted, "link long, count long").groupBy("link").agg(
        F.sum("count").alias("count"))


def with_link_strength(aligned: DataFrame, b_ids: int) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A link is among the best if no other pair with its B id is linked more often
    in the corpus; ``count_sum`` adds the corpus-wide counts of all links.
    """
    table = link_counts(aligned).toArrow().sort_by("link")  # bounded by the vocabularies, see above
    known, count = (table.column(name).to_numpy() for name in ("link", "count"))
    most = np.zeros(b_ids, np.int64)
    np.maximum.at(most, known % b_ids, count)
    best = count == most[known % b_ids]
    others = [name for name in aligned.columns if name != "links"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            offsets = np.cumsum([0, *(pc.binary_length(links).to_numpy() // 8)])
            place = np.searchsorted(known, _numbers(links))
            sums = [np.concatenate([[0], np.cumsum(own[place], dtype=np.int64)]) for own in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array(np.diff(offsets).astype(np.int64)),
                 *(pa.array(own[offsets[1:]] - own[offsets[:-1]]) for own in sums)],
                [*others, "n_links", "n_best", "count_sum"])

    schema = aligned.select(others).schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return aligned.mapInArrow(weighed, schema)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how strong their links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)
    aligned = align_texts(Tables(spark, tables_dir).read("documents"), *vocabularies, digests=True)
    kept = saved(aligned.withColumnRenamed("groups", "groups_sha256"), "aligned-texts")
    b_ids = SentencePieceProcessor(model_file=vocabularies[1]).vocab_size()
    return with_link_strength(kept, b_ids).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
