"""Find benchmark passages in a corpus with a positional inverted index.

The index stores where each chosen benchmark term stands in the corpus.  Each
run of words of a benchmark item (a window) is looked up through its rarest
terms: every posting list is shifted by the term's place in the window, and
places that all lists share are candidate matches.  A candidate is then
compared word by word with the document.

All work is in built-in functions.  Documents are read three times (term
counts, postings, comparison) and their text is only shuffled when the list of
candidates is too large to send to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.tables import broadcast_if_small, saved
from lakecurate.llm.url_filter import LOWER, UPPER
from lakecurate.session import Tables

WINDOW_WORDS = 13
LISTS = 2  # posting lists intersected for each window
HIT_SHARE = 20  # one hit word in so many makes a document contaminated
BROADCAST_ROWS = 200_000  # of a term and some numbers each
BROADCAST_WORDS = 1_000_000  # of the items to compare with documents, about 30 bytes each

# ASCII other than digits and letters; every other character belongs to a word.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)) \
        .otherwise(F.translate(word, UPPER, LOWER))


def _pieces(text: Column) -> Column:
    """Words in order, with an empty piece before a leading and after a trailing break."""
    return F.split(F.coalesce(text, F.lit("")), BREAKS)


def words(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.filter(F.transform(_pieces(text), _lower_ascii), lambda word: word != "")


def _tokens(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, text_key, position`` of every corpus word among ``terms``; copies of a text share a key."""
    placed = docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(_pieces(F.col("text")))
                         .alias("position", "piece"))
    return placed.select(_lower_ascii(F.col("piece")).alias("term"), "text_key", "position").join(
        broadcast_if_small(terms, terms.count(), BROADCAST_ROWS), "term")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``item, item_id, item_words, length``: items with words; a short item is one window of its own length."""
    return benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0) \
        .distinct().select(F.monotonically_increasing_id().alias("item"), "item_id", "item_words",
                           F.least(F.size("item_words"), F.lit(window_words)).alias("length"))


def rarest_terms(items: DataFrame, docs: DataFrame, lists: int = LISTS) -> DataFrame:
    """``term, item, window, offset, list, lists``: the rarest corpus terms of each window and their places in it."""
    placed = items.select("item", "length", F.posexplode("item_words").alias("place", "term"))
    terms = saved(placed.select("term").distinct(), "benchmark-terms")
    counts = _tokens(docs, terms).groupBy("term").agg(F.count("*").alias("rows"))
    ranked = placed.join(counts, "term", "left").groupBy("item", "length").agg(F.array_sort(F.collect_list(
        F.struct("place", F.coalesce("rows", F.lit(0)).alias("rows"), "term"))).alias("terms"))
    windows = ranked.select("item", "length", "terms", F.explode(F.sequence(
        F.lit(0), F.size("terms") - F.col("length"))).alias("window"))
    rarest = F.slice(F.array_sort(F.transform(
        F.slice("terms", F.col("window") + 1, F.col("length")),
        lambda term: F.struct(term["rows"].alias("rows"), (term["place"] - F.col("window")).alias("offset"),
                              term["term"].alias("term")))), 1, lists)
    return windows.select("item", "window", rarest.alias("rarest")).select(
        "item", "window", F.size("rarest").alias("lists"), F.posexplode("rarest").alias("list", "pick")) \
        .select("pick.term", "item", "window", "pick.offset", "list", "lists")


def postings(docs: DataFrame, picks: DataFrame) -> DataFrame:
    """The stored index: ``term, text_key, position`` for the terms that ``picks`` looks up."""
    return saved(_tokens(docs, saved(picks.select("term").distinct(), "picked-terms")), "postings")


def phrase_candidates(index: DataFrame, picks: DataFrame) -> DataFrame:
    """``text_key, item, shift``: where all lists of a window agree; item word i meets text piece i + shift."""
    start = F.col("position") - F.col("offset")
    return index.join(broadcast_if_small(picks, picks.count(), BROADCAST_ROWS), "term") \
        .groupBy("text_key", "item", "window", "lists", start.alias("start")) \
        .agg(F.bit_or(F.expr("shiftleft(1, list)")).alias("found")) \
        .where(F.bit_count("found") == F.col("lists")) \
        .select("text_key", "item", (F.col("start") - F.col("window")).alias("shift")).distinct()


def proximity_matches(index: DataFrame, picks: DataFrame, slop: int) -> DataFrame:
    """``text_key, item, window``: the two rarest terms of a window stand within ``slop`` words of their distance.

    Windows with a single term match wherever it stands.  Places meet in blocks
    of ``slop + 1`` words, so only neighbouring places are compared.
    """
    start = F.col("position") - F.col("offset")
    placed = index.join(broadcast_if_small(picks, picks.count(), BROADCAST_ROWS), "term").select(
        "text_key", "item", "window", "lists", "list", start.alias("start"),
        F.floor(start / (slop + 1)).alias("block"))
    first = placed.where("list = 0")
    beside = placed.where("list = 1").select(
        "text_key", "item", "window", F.col("start").alias("other"),
        F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block"))
    both = first.join(beside, ["text_key", "item", "window", "block"]).where(
        F.abs(F.col("start") - F.col("other")) <= slop)
    return both.select("text_key", "item", "window").union(
        first.where("lists = 1").select("text_key", "item", "window")).distinct()


def _matched_windows(pieces: Column, alignment: Column) -> Column:
    """Windows of the aligned item that the text holds, as arrays of the pieces they cover."""
    first = F.greatest(F.lit(0), -alignment["shift"])
    held = F.transform(F.slice(pieces, first + alignment["shift"] + 1, F.size(alignment["item_words"])), _lower_ascii)
    last = F.least(F.size(alignment["item_words"]), first + F.size(held)) - alignment["length"]
    matching = F.filter(
        F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>")),
        lambda window: F.slice(held, window - first + 1, alignment["length"]) ==
        F.slice(alignment["item_words"], window + 1, alignment["length"]))
    return F.flatten(F.transform(matching, lambda window: F.sequence(
        window + alignment["shift"], window + alignment["shift"] + alignment["length"] - 1)))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc, n_words, n_hit, items, contaminated`` for every row of ``docs (text, ...)``; ``doc`` is the row as it came.

    A word is hit if it stands in an occurrence of a window of any item; one hit
    word in twenty makes a document contaminated.  ``items`` holds the ids, as
    sorted strings, of the items with an occurring window.  Null and wordless
    texts have no words and are clean; null or wordless items match nothing, and
    an item without an id marks words but isn't listed.  Rows are judged one by
    one, so repeated rows and ids are no matter.
    """
    items = saved(benchmark_windows(benchmark, window_words), "benchmark-items")
    picks = saved(rarest_terms(items, docs), "rarest-terms")
    candidates = phrase_candidates(postings(docs, picks), picks)
    by_text = saved(candidates.join(items, "item").groupBy("text_key").agg(F.collect_list(
        F.struct("item_id", "item_words", "length", F.col("shift").cast("int").alias("shift"))).alias("alignments")),
        "candidates")
    sent_words = by_text.agg(F.coalesce(F.sum(F.aggregate("alignments", F.lit(0).cast("long"), lambda total, alignment:
                                                          total + F.size(alignment["item_words"]) + 5)), F.lit(0))).first()[0]

    own = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"))
    pieces = _pieces(F.col("doc.text"))
    edges = F.when(F.size("pieces") == 1, (F.element_at("pieces", 1) == "").cast("int")).otherwise(
        (F.element_at("pieces", 1) == "").cast("int") + (F.element_at("pieces", -1) == "").cast("int"))
    found = own.withColumn("text_key", F.xxhash64("doc.text")) \
        .join(broadcast_if_small(by_text, sent_words, BROADCAST_WORDS), "text_key", "left") \
        .select("doc", "alignments", pieces.alias("pieces")) \
        .select("doc", (F.size("pieces") - edges).cast("long").alias("n_words"),
                F.when(F.col("alignments").isNotNull(), F.transform("alignments", lambda alignment: F.struct(
                    alignment["item_id"].cast("string").alias("item_id"),
                    _matched_windows(F.col("pieces"), alignment).alias("hit")))).alias("matches")) \
        .withColumn("matches", F.filter(F.coalesce("matches", F.array().cast(
            "array<struct<item_id:string,hit:array<int>>>")), lambda match: F.size(match["hit"]) > 0))
    return found.select(
        "doc", "n_words",
        F.size(F.array_distinct(F.flatten("matches.hit"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda item: item.isNotNull()))).alias("items")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The clean rows of ``docs``, with its columns."""
    return contamination(docs, benchmark).where("NOT contaminated").select("doc.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    tables = Tables(spark, tables_dir)
    return contamination(tables.read("documents").select("doc_id", "text"), tables.read("benchmark")).select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
