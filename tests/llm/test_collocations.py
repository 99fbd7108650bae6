import random
import re
from collections import Counter

import numpy as np
import pytest

from lakecurate.llm import collocations as c
from lakecurate.llm import tables


def slow_collocations(rows, top, least):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        candidates = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        ranked = []
        for phrase, a in candidates.items():
            if any(len(other) > len(phrase) and 100 * b >= 80 * a and any(
                    other[i:i + len(phrase)] == phrase for i in range(len(other))) for other, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return found


@pytest.mark.parametrize("chunk_words, shard_phrases, cut", [(200, 50, 30), (2_000_000, 2_000_000, 4 << 20)])
def test_matches_a_count_of_every_phrase(spark, monkeypatch, chunk_words, shard_phrases, cut):
    monkeypatch.setattr(c, "CUT_BYTES", cut)
    monkeypatch.setattr(c, "CHUNK_WORDS", chunk_words)
    dice = random.Random(9)
    pool = ["of", "the", "New", "york", "ÉTÉ", "été", "a", "b-c", "\xa0", "."] + [f"w{i}" for i in range(12)]
    fixed = ["new york city hall", "of the", "a b-c, a", "ÉTÉ a w1"]
    rows = []
    for i in range(240):
        words = [dice.choice(fixed) if dice.random() < 0.3 else dice.choice(pool) for _ in range(dice.randrange(30))]
        rows.append((dice.choice(["en", "pt", None]), dice.choice([" ", " ", "  ", "\t"]).join(words) + dice.choice(["", "!\n", "\x0b"])))
    rows += [("en", None), ("xx", ""), ("en", " .. "), ("zz", "only once"), *rows[:5]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, words int").repartition(4)
    got = c.collocations(docs, top=40, least=6, chunk_words=chunk_words, shard_phrases=shard_phrases).collect()
    assert sorted(map(tuple, got)) == sorted(slow_collocations(rows, 40, 6))


@pytest.mark.parametrize("ids, shard_bits", [(3, 0), (90_000, 5), (2**32 - 1, 12)])
def test_filters_are_lossless(ids, shard_bits):
    dice = np.random.default_rng(ids)
    packing = c.Packing(ids)
    numbers = [dice.integers(0, ids + 1, 5000) for _ in range(4)]
    high, low = packing.pack(numbers)
    assert all((a == b).all() for a, b in zip(packing.unpack(high, low), numbers))
    high_bits = packing.bits - shard_bits
    high, low, counts = c.merged(high & np.uint64((1 << high_bits) - 1), low, dice.integers(1, 400, 5000))
    assert counts.sum() > 0 and (np.diff(high.astype(object)) >= 0).all()
    data = c.QuotientFilter.to_bytes(high, low, counts, high_bits, packing.bits)
    for own, other in zip(c.QuotientFilter.from_bytes(data, high_bits, packing.bits), (high, low, counts)):
        assert (own == other).all()


def test_stored_chunks_lie_in_small_files(spark, monkeypatch):
    folders = {}
    monkeypatch.setattr(tables, "scratch_dir", lambda session, name, own=tables.scratch_dir: folders.setdefault(name, own(session, name)))
    c.collocations(spark.createDataFrame([("en", "a b c d")] * 90, "lang string, text string").coalesce(1), chunk_words=20)
    files = spark.read.parquet(folders["word-chunks"]).groupBy("_metadata.file_path").count().collect()
    assert sum(row["count"] for row in files) > c.CHUNKS_PER_FILE >= max(row["count"] for row in files)


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
