"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from lakecurate.llm import personal_data as p


def passes_luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(map(int, str(2 * digit)))
    return total % 10 == 0


def slow_spans(text):
    found = []
    for kind, pattern in enumerate([
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == p.IP and max(map(int, match[0].split("."))) > 255
                    or kind == p.CARD and not (14 <= len(digits) <= 19 and passes_luhn(digits))
                    or kind == p.PHONE and not 10 <= len(digits) <= 15):
                continue
            found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_strict_spans_match_plain_patterns():
    dice = random.Random(2)
    for _ in range(20_000):
        text = "".join(dice.choice("ab.@-_ %+()0195 4é") for _ in range(dice.randrange(50)))
        assert [(span.start, span.kind, span.end) for span in p.strict_spans(text)] == slow_spans(text), text
    card = "paid with 4111 1111-1111 1111, not 4111 1111 1111 1112"
    assert [card[span.start:span.end] for span in p.strict_spans(card)] == ["4111 1111-1111 1111"]


def test_voting_finds_the_reliable_labelers():
    dice = random.Random(8)
    truth = np.array([dice.random() < 0.3 for _ in range(4000)])
    accuracy = [0.95, 0.9, 0.55]
    votes = np.array([[0 if dice.random() < 0.2 else 1 if (dice.random() < right) == own else -1 for right in accuracy]
                      for own in truth])
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = p.label_chances(patterns, counts, 3)[place.ravel()]
    assert np.mean((chance > 0.5) == truth) > 0.89 > np.mean((votes.sum(axis=1) > 0) == truth)


def corpus(dice):
    words = "the light of a house was and under tree stone river in to".split()

    def around(middle):
        return " ".join([*dice.choices(words, k=6), middle, *dice.choices(words, k=6)])

    def number(form):
        return re.sub("9", lambda _: str(dice.randrange(2, 9)), form)

    strict = [around(dice.choice(["phone ", "call ", ""]) + number("+1 (299) 555-9999")) for _ in range(150)]
    national = [around(dice.choice(["phone ", "call "]) + number("(299) 555-9999")) for _ in range(60)]
    orders = [around(dice.choice(["order ", "serial "]) + number("299-555-9999")) for _ in range(120)]
    tokens = [around(f'"{dice.getrandbits(48):x}{dice.randrange(10**8, 10**9)}{dice.getrandbits(40):x}"') for _ in range(60)]
    return strict, national, orders + tokens


def test_adds_spans_that_labelers_agree_on(spark):
    strict, national, orders = corpus(random.Random(4))
    texts = strict + national + orders + [None, "", "no data", strict[0]]
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)] + [(None, strict[1], "own")],
                                 "doc_id long, text string, spans string").repartition(3)
    rows = p.personal_spans(docs).collect()
    assert len(rows) == len(texts) + 1
    found = {row.doc_id: row.spans for row in rows}
    for doc_id, text in enumerate(texts):
        own = [(span.start, p.KINDS.index(span.kind), span.end) for span in found[doc_id] if span.strict]
        assert own == slow_spans(text or "")
    added = [sum(any(not span.strict for span in found[i]) for i in places) for places in (
        range(150), range(150, 210), range(210, 390))]
    assert added[0] == 0 and added[1] >= 54 and added[2] <= 6


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1 " * 150_000, "+1" + " " * 300_000, "a@" * 150_000, "300." * 100_000):
        assert p.strict_spans(text) == []
        p.possible_spans(text)


def test_query_columns(spark, tmp_path):
    text = "write to ann@example.org or 10.0.0.1"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row.doc_id: row for row in p.document_personal_data(spark, str(tmp_path)).collect()}
    written = "email:9:24,ip:28:36"
    assert rows[1][1:] == (1, 1, 0, 0, hashlib.sha256(written.encode()).hexdigest(), written)
    assert rows[2][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    empty = p.personal_spans(docs.limit(0))
    assert empty.count() == 0
