import random
import re

from lakecurate.llm import decontaminate as d


def slow_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_judgement(text, items):
    own = slow_words(text)
    hit, found = set(), set()
    for item_id, item in items:
        terms = slow_words(item)
        size = min(13, len(terms))
        for window in range(len(terms) - size + 1 if terms else 0):
            for start in range(len(own) - size + 1):
                if own[start:start + size] == terms[window:window + size]:
                    hit.update(range(start, start + size))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_a_word_by_word_search(spark):
    dice = random.Random(11)
    pool = ["the", "of", "Ärger", "ÉCOLE", "école", "x1", "ABC", "abc", "rare", "Kelvin"]
    item_texts = [" ".join(dice.choice(pool) for _ in range(dice.randrange(1, 30))) for _ in range(12)]
    items = [*enumerate(item_texts), (90, None), (91, " ,.!"), (92, "rare"), (3, "the of the of the of the of")]
    texts = []
    for _ in range(40):
        cut = dice.choice(item_texts).split()
        low = dice.randrange(len(cut))
        middle = dice.choice([", ", " ", "\n-- "]).join(cut[low:low + dice.randrange(1, 30)])
        around = [" ".join(dice.choice(pool[:5]) for _ in range(dice.randrange(0, 40))) for _ in range(2)]
        texts.append(dice.choice(["", ", "]) + around[0] + " " + middle + " " + around[1] + dice.choice(["", "."]))
    texts += [None, "", "...", item_texts[0], item_texts[0], "The Of " * 3000]
    rows = [(i, text, "pieces", 1) for i, text in enumerate(texts)] + [(None, item_texts[1], "alignments", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, contaminated string, n_hit long")
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = d.contamination(docs, benchmark).select("doc.doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert len(got) == len(rows)
    for row in got:
        text = item_texts[1] if row.doc_id is None else texts[row.doc_id]
        assert tuple(row)[1:] == slow_judgement(text, items), text
    clean = d.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not row.contaminated for row in got)


def test_proximity_allows_moved_terms(spark):
    docs = spark.createDataFrame([("alpha one two beta",), ("alpha one two three four beta",), ("beta alpha",)],
                                 "text string")
    items = d.benchmark_windows(spark.createDataFrame([(1, "alpha one beta")], "item_id long, text string"))
    picks = spark.createDataFrame([("alpha", 0, 0, 0, 0, 2), ("beta", 0, 0, 2, 1, 2)],
                                  "term string, item long, window int, offset int, list int, lists int")
    assert items.count() == 1
    index = d.postings(docs, picks)
    assert [d.proximity_matches(index, picks, slop).count() for slop in (0, 1, 3)] == [0, 1, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert d.contamination(docs.limit(0), benchmark).count() == 0
    assert d.contamination(docs, benchmark.limit(0)).first().contaminated is False
    assert d.contamination(docs, benchmark).first().contaminated is True
