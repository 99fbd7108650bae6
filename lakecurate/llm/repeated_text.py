"""Remove byte strings that stand more than once in a corpus, by distributed prefix doubling.

Every start position of a string of ``min_bytes`` bytes gets ranks for growing
lengths: the rank of a string of 2n bytes is made from the pair of ranks of its
halves, n bytes apart.  Equal strings have equal ranks, and a position whose
rank is unique in the corpus at some length leaves the search.  Spark groups
and sorts by rank at three lengths:

1. A seed of 32 bytes.  Each string is represented by the seed of least rank
   within it, its anchor, so that one row stands for the run of neighbouring
   strings that share an anchor (about 190 bytes apart) and not one for each byte.
2. The whole text that a run of strings covers.  Runs that are equal as a whole,
   such as those of copied documents, are settled by counting.
3. ``min_bytes`` bytes, for the strings of the few runs that share an anchor with
   other runs but are not equal: the edges of repeated passages.

Ranks are 64-bit numbers computed where the text is, which spares a join for
every doubling; runs are compared under both seed and text ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import map_texts, slices, utf8
from lakecurate.llm.tables import saved
from lakecurate.session import Tables

MIN_BYTES = 400
SEED_BYTES = 32
BLOCK = 1 << 19  # start positions of a long text that are ranked together
HOT_RUNS = 20_000  # unequal runs of one anchor that a task compares; more are ranked across tasks
MOST_HOT_KEYS = 5_000  # sent to every executor

_BYTE_RANKS = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_RUN = "id long, text_hash long, start int, windows int, seed long, content long"


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the string of ``length`` bytes at each position that has so many bytes left."""
    rank, size = _BYTE_RANKS[data], 1
    while size < length:
        offset = min(size, length - size)  # the second half may overlap the first
        pair = rank[:-offset] * np.uint64(0x9E3779B97F4A7C15)
        pair ^= pair >> np.uint64(29)
        pair += rank[offset:]
        pair *= np.uint64(0xBF58476D1CE4E5B9)
        pair ^= pair >> np.uint64(32)
        rank, size = pair, size + offset
    return rank


def _runs(text: bytes, min_bytes: int, seed_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, number of strings and seed rank of each run of strings with the same anchor."""
    seeds = min_bytes - seed_bytes + 1  # in each string
    for block in range(0, len(text) - min_bytes + 1, BLOCK):
        rank = ranks(np.frombuffer(text, np.uint8)[block:block + BLOCK + min_bytes - 1], seed_bytes)
        # The low bits give way to the position, so that the leftmost of equal seeds is the least.
        least = (rank & ~np.uint64(2 * BLOCK - 1)) | np.arange(len(rank), dtype=np.uint64)
        size = 1
        while size < seeds:
            offset = min(size, seeds - size)
            least = np.minimum(least[:-offset], least[offset:])
            size += offset
        anchor = (least & np.uint64(2 * BLOCK - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        yield block + first, np.diff(first, append=len(anchor)), rank[anchor[first]]


def _ranked_runs(docs: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, start, windows, seed, content = [], [], [], [], []
            for row, text in enumerate(utf8(batch, "text")):
                for first, count, rank in _runs(text, min_bytes, seed_bytes):
                    owner.append(np.full(len(first), row))
                    start.append(first)
                    windows.append(count)
                    seed.append(rank)
                    content += [xxhash.xxh3_64_intdigest(text[low:high]) for low, high in
                                zip(first.tolist(), (first + count + min_bytes - 1).tolist())]
            if owner:
                own = batch.select(["id", "text_hash"]).take(pa.array(np.concatenate(owner)))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(np.concatenate(start), pa.int32()),
                     pa.array(np.concatenate(windows), pa.int32()), pa.array(np.concatenate(seed).view(np.int64)),
                     pa.array(np.array(content, np.uint64).view(np.int64))],
                    ["id", "text_hash", "start", "windows", "seed", "content"])

    return map_texts(docs.select("id", "text_hash", "text"), ranked, _RUN)


def _cut_pieces(docs: DataFrame, min_bytes: int) -> DataFrame:
    """The text that each open run covers; ``docs`` holds its open runs as an array."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [{"id": key, "text_hash": text_hash, **run,
                     "piece": text[run["start"]:run["start"] + run["windows"] + min_bytes - 1]}
                    for key, text_hash, text, runs in zip(
                        batch.column("id").to_pylist(), batch.column("text_hash").to_pylist(), utf8(batch, "text"),
                        batch.column("runs").to_pylist()) for run in runs]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                ("seed", pa.int64()), ("copied", pa.bool_()), ("hot", pa.bool_()), ("piece", pa.binary())]))

    return map_texts(docs, cut, "id long, text_hash long, start int, windows int, seed long, copied boolean, "
                                "hot boolean, piece binary")


def _string_ranks(batch: pa.RecordBatch, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, row and place in the text of every string that starts in a run of ``batch``."""
    pieces = batch.column("piece").to_pylist()
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    windows = lengths - min_bytes + 1
    row = np.repeat(np.arange(len(pieces)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    rank = ranks(np.frombuffer(b"".join(pieces), np.uint8), min_bytes)[(np.cumsum(lengths) - lengths)[row] + within]
    return rank, row, batch.column("start").to_numpy()[row] + within


def _compare_in_tasks(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated strings among runs that share an anchor, all of which are in one task, as spans of text."""
    def repeated(batch: pa.RecordBatch) -> pa.RecordBatch:
        rank, row, place = _string_ranks(batch, min_bytes)
        order = np.argsort(rank)
        equal = rank[order][1:] == rank[order][:-1]
        found = np.zeros(len(rank), bool)
        found[order[1:][equal]] = True
        found[order[:-1][equal]] = True
        found &= ~batch.column("copied").to_numpy(zero_copy_only=False)[row]
        row, place = row[found], place[found]
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        last = np.append(first[1:], len(row)) - 1 if len(first) else first
        own = batch.select(["id", "text_hash"]).take(pa.array(row[first]))
        return pa.RecordBatch.from_arrays(
            [*own.columns, pa.array(place[first], pa.int32()), pa.array(place[last] + min_bytes, pa.int32())],
            ["id", "text_hash", "start", "end"])

    def by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last seed's runs may go on in the next batch
        for batch in slices(batches, "piece"):
            seed = batch.column("seed").to_numpy()
            last = int(np.searchsorted(seed, seed[-1])) if len(seed) else 0
            if last or (held and len(seed) and held[-1].column("seed")[-1].as_py() != seed[0]):
                yield repeated(pa.concat_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held and sum(batch.num_rows for batch in held):
            yield repeated(pa.concat_batches(held))

    return map_texts(
        pieces.repartition("seed").sortWithinPartitions("seed"), by_seed, "id long, text_hash long, start int, end int")


def _compare_across_tasks(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Like :func:`_compare_in_tasks`, with a row for each string, for anchors of very many unequal runs."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "piece"):
            rank, row, place = _string_ranks(batch, min_bytes)
            own = batch.select(["id", "text_hash", "copied"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(place, pa.int32()), pa.array(rank.view(np.int64))],
                ["id", "text_hash", "copied", "start", "string_rank"])

    strings = saved(map_texts(
        pieces, ranked, "id long, text_hash long, copied boolean, start int, string_rank long"), "string-ranks")
    repeated = saved(strings.groupBy("string_rank").count().where("count > 1"), "repeated-strings")
    return strings.where("NOT copied").join(repeated, "string_rank").select(
        "id", "text_hash", "start", (F.col("start") + min_bytes).alias("end"))


def _with_keys(docs: DataFrame) -> DataFrame:
    """Nest the row in ``doc`` beside the key of its document; repeated rows share a key and a result."""
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    return docs.select(own.alias("doc")).select(
        "doc", F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("doc.text").alias("text_hash"), F.col("doc.text").alias("text"))


def _copied_runs(runs: DataFrame, equal: DataFrame, hot_runs: int) -> DataFrame:
    """The rows of ``runs`` that stand more than once, by the counts in ``equal``.

    A run with very many copies would put them all in one task of the join, so
    these are found with a list of such runs on every executor.  They have at
    least one in ``MOST_HOT_KEYS`` of all rows each, which bounds the list.
    """
    keys, hot_rows = ["seed", "content"], max(hot_runs, runs.count() // MOST_HOT_KEYS)
    hot = equal.where(F.col("rows") > hot_rows).select(*keys)
    copied = equal.where(F.col("rows").between(2, hot_rows)).select(*keys)
    if hot.isEmpty():
        return runs.join(copied, keys)
    hot = F.broadcast(hot)
    return runs.join(hot, keys, "left_anti").join(copied, keys).unionByName(runs.join(hot, keys))


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, seed_bytes: int = SEED_BYTES,
                   hot_runs: int = HOT_RUNS) -> DataFrame:
    """``id, text_hash, start, end``: bytes covered by strings that start more than once in the corpus.

    ``docs`` comes from :func:`_with_keys`.  Spans may overlap.
    """
    runs = saved(_ranked_runs(docs, min_bytes, seed_bytes), "ranked-runs")
    equal = saved(runs.groupBy("seed", "content").agg(
        F.count("*").alias("rows"), F.min(F.struct("id", "text_hash", "start", "windows")).alias("run")), "equal-runs")
    whole = _copied_runs(runs, equal, hot_runs).select(
        "id", "text_hash", "start", (F.col("start") + F.col("windows") + (min_bytes - 1)).alias("end"))

    # Anchors with unequal runs, at least one of which isn't settled.
    open_seeds = equal.groupBy("seed").agg(F.count("*").alias("runs"), F.min("rows").alias("least")) \
        .where("runs > 1 AND least = 1").select("seed", (F.col("runs") > hot_runs).alias("hot"))
    open_runs = saved(equal.join(saved(open_seeds, "open-anchors"), "seed").select(
        "run.id", "run.text_hash", F.struct("run.start", "run.windows", "seed", (F.col("rows") > 1).alias("copied"),
                                            "hot").alias("run")).groupBy("id", "text_hash")
        .agg(F.collect_list("run").alias("runs")), "open-runs")
    hot = open_runs.agg(F.bool_or(F.exists("runs", lambda run: run["hot"]))).first()[0]
    pieces = saved(_cut_pieces(docs.select("id", "text_hash", "text").join(open_runs, ["id", "text_hash"]), min_bytes),
                   "open-pieces")
    spans = whole.unionByName(_compare_in_tasks(pieces.where("NOT hot"), min_bytes))
    return spans.unionByName(_compare_across_tasks(pieces.where("hot"), min_bytes)) if hot else spans


def remove_repeated_text(docs: DataFrame, min_bytes: int = MIN_BYTES, seed_bytes: int = SEED_BYTES,
                         hot_runs: int = HOT_RUNS, as_text: bool = False) -> DataFrame:
    """``doc, n_bytes, n_removed, n_spans, kept`` for every row of ``docs (doc_id, text, ...)``.

    Each byte covered by a string of ``min_bytes`` bytes that also starts anywhere
    else in the table, the same text included, is removed; ``kept`` holds the
    others and ``doc`` the row as it came.  All copies go, the first one too, and
    strings are judged on the input.  Null texts count as empty, repeated rows as
    copies.  A cut may fall inside a character, so ``kept`` is binary; with
    ``as_text`` it is a string that lacks the characters which a cut splits.
    """
    keyed = _with_keys(docs)
    spans = saved(repeated_spans(keyed, min_bytes, seed_bytes, hot_runs).groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            size, removed, found, kept = [], [], [], []
            lists = batch.column("spans")
            for text, low, high in zip(utf8(batch, "text"), lists.field(0).to_pylist(), lists.field(1).to_pylist()):
                size.append(len(text))
                if not low:
                    removed.append(0)
                    found.append(0)
                    kept.append(text)
                    continue
                change = np.bincount(low, minlength=len(text) + 1) - np.bincount(high, minlength=len(text) + 1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                found.append(int((np.diff(gone, prepend=False) & gone).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            left = pa.array([text.decode(errors="ignore") for text in kept], pa.string()) if as_text \
                else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(counts, pa.int64()) for counts in (size, removed, found)), left],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    lists = spans.select("id", "text_hash", F.struct("spans.start", "spans.end").alias("spans"))
    joined = keyed.drop("text").join(lists, ["id", "text_hash"], "left").select("doc", "doc.text", "spans")
    schema = joined.select("doc").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return map_texts(joined, cut, schema.add("kept", "string" if as_text else "binary"))


def without_repeated_text(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with repeated text cut out of ``text``, and ``n_chars``, if there, counted anew.

    A character that a cut splits is dropped.
    """
    return remove_repeated_text(docs, min_bytes, as_text=True).select(*[
        F.col("kept").alias(name) if name == "text" else F.length("kept").cast("long").alias(name)
        if name == "n_chars" else F.col(f"doc.`{name}`") for name in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document, and the digest of what is left."""
    docs = Tables(spark, tables_dir).read("documents").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
