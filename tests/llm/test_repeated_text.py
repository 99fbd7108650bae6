import random
from collections import Counter

import pytest

from lakecurate.llm import repeated_text as r


def slow_removal(texts, length):
    """Counts every string of ``length`` bytes and marks the bytes of those seen twice."""
    texts = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    found = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(1 for i, own in enumerate(gone) if own and not (i and gone[i - 1]))
        found.append((len(text), sum(gone), spans, bytes(b for b, own in zip(text, gone) if not own)))
    return found


def passages(dice, letters, longest):
    return ["".join(dice.choice(letters) for _ in range(dice.randrange(longest))) for _ in range(12)]


@pytest.mark.parametrize("length, seed, hot", [(24, 8, 20_000), (24, 8, 2), (400, 32, 20_000)])
def test_matches_a_count_of_every_string(spark, length, seed, hot):
    dice = random.Random(length + hot)
    shared = passages(dice, "abé \n", 3 * length) + ["x" * 3 * length, "xy" * length]
    texts = []
    for _ in range(60):
        parts = [dice.choice(shared)[dice.randrange(length // 2):] if dice.random() < .5 else
                 "".join(dice.choice("abcdefgh é") for _ in range(dice.randrange(2 * length)))
                 for _ in range(dice.randrange(1, 6))]
        texts.append("".join(parts))
    texts += [None, "", "short", texts[0], texts[0], texts[1] + "!"]
    rows = [(i, text, "own", i) for i, text in enumerate(texts)] + [(None, texts[2], "no id", 0), (3, texts[3], "again", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_spans long")
    want = slow_removal([row[1] for row in rows], length)
    got = r.remove_repeated_text(docs, length, seed, hot).select("doc", "n_bytes", "n_removed", "n_spans", "kept") \
        .collect()
    found = sorted((tuple(row.doc), (*row[1:4], bytes(row.kept))) for row in got if row.doc.doc_id is not None)
    assert found == sorted((row, own) for row, own in zip(rows, want) if row[0] is not None)
    assert [tuple(row)[1:4] for row in got if row.doc.doc_id is None] == [want[-2][:3]]


def test_text_longer_than_a_block(spark, monkeypatch):
    dice = random.Random(2)
    monkeypatch.setattr(r, "BLOCK", 1 << 10)
    passage = "".join(dice.choice("abcdef") for _ in range(3000))
    own = ["".join(dice.choice("ghijkl") for _ in range(5000)) for _ in range(2)]
    text = own[0] + passage + own[1]
    runs = [run for run in r._runs(text.encode(), 400, 32)]
    assert sum(int(count.sum()) for _, count, _ in runs) == len(text) - 399
    docs = spark.createDataFrame([(1, text), (2, passage)], "doc_id long, text string")
    got = {row.doc.doc_id: (row.n_removed, row.n_spans) for row in r.remove_repeated_text(docs).collect()}
    assert got == {1: (3000, 1), 2: (3000, 1)}


def test_cut_documents_keep_their_columns(spark):
    passage = "é" * 300
    docs = spark.createDataFrame([(1, "A" + passage + "B", "s", 302), (2, passage, "s", 300), (3, "clean", "t", 5),
                                  (4, None, "t", 0)], "doc_id long, text string, source string, n_chars long")
    cut = r.without_repeated_text(docs)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [(1, "AB", "s", 2), (2, "", "s", 0), (3, "clean", "t", 5), (4, "", "t", 0)]
    assert r.without_repeated_text(docs.limit(0)).count() == 0
