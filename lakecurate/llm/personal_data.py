"""Find personal data in texts by weak supervision.

Four kinds are known: e-mail and IP addresses, payment card numbers and phone
numbers.  Strict patterns with their checks (:func:`strict_spans`) decide on
their own.  Wider patterns propose further spans, such as a number in national
form or an address that spells out its ``at``, and simple labelers vote on all
of them:

* the strict pattern with its checks,
* gazetteers of top-level domains, card issuers and calling codes,
* words around the span that name the kind, or something else,
* forms that point to dates, serial numbers or parts of longer tokens.

Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and so how likely each span is personal.  Those
chances train a classifier on votes, form and context, which decides about the
proposed spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import map_texts, slices, strings
from lakecurate.llm.tables import saved
from lakecurate.session import Tables

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
TRAINING_SPANS = 50_000  # that the classifier learns from, those which hash lowest
FEATURES = 1 << 14
THRESHOLD = 0.9  # chance from which a proposed span is taken

# The strict patterns.  Each starts only where its leading run of characters
# starts, which keeps the search linear in the text.
_LOCAL = "A-Za-z0-9._%+-"
_ADDRESS = rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL_HERE, _EMAIL = re.compile(_ADDRESS), re.compile(rf"(?<![{_LOCAL}]){_ADDRESS}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What else may be meant as an address or a number.
_SPELT_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[{] ?at ?[)\]}] ?[\w-]{1,64}+(?: ?(?:\.|[(\[{] ?(?:dot|punkt|punto|point) ?[)\]}]) ?[\w-]{1,64}+)+",
    re.IGNORECASE)
_NUMBER = re.compile(r"(?<![0-9])\(?\+?[0-9](?:[ ()./-]{0,2}[0-9])++")

_DOMAINS = re.compile(r"\.(?:com|org|net|edu|gov|mil|int|info|biz|name|[a-z]{2})$", re.IGNORECASE)
_ISSUERS = re.compile(
    r"4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[068]\d{12}|(?:6011|65\d\d|64[4-9]\d)\d{12}|35\d{14}")
_CALLING_CODES = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69]\d|3[578]\d|42\d|5[09]\d|6[789]\d|8[58]\d|9[679]\d")
_OTHER_FORM = re.compile(
    r"(?:19|20)\d\d[-./ ][01]?\d[-./ ][0-3]?\d.*|[0-3]?\d[-./ ][01]?\d[-./ ](?:19|20)\d\d.*|(.)\1*|0?1234567.*", re.DOTALL)

# Words that name a kind before a span, and words that name something else.
_CUES = {
    EMAIL: "mail email e-mail correo courriel contact contacto kontakt write",
    IP: "ip ipv4 address adresse dirección client visitor host",
    CARD: "card visa mastercard amex credit debit tarjeta karte kreditkarte carte",
    PHONE: "phone tel telephone telefon teléfono téléphone mobile cell call fax handy móvil portable whatsapp sms",
}
_CUES = {kind: frozenset(words.split()) for kind, words in _CUES.items()}
_OTHER_CUES = frozenset(
    "version release section order invoice isbn issn serial tracking token key hash id article total price sum "
    "pedido factura rechnung bestellung commande facture total".split())
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")


class Span(NamedTuple):
    """A possible piece of personal data: code points from ``start`` to before ``end``."""

    kind: int
    start: int
    end: int
    strict: bool
    checked: int  # 1 if the strict pattern and its checks hold, -1 if a check fails, 0 without the pattern


def _luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(digit - 9 if digit > 9 else digit for digit in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _emails(text: str) -> Iterator[re.Match[str]]:
    place = 0
    while found := _EMAIL_HERE.match(text, place) or _EMAIL.search(text, place):
        yield found
        place = found.end()


def _patterned(text: str) -> Iterator[Span]:
    """Every match of a strict pattern, with the outcome of its checks."""
    if "@" in text:
        for found in _emails(text):
            yield Span(EMAIL, *found.span(), True, 1)
    for found in _IP.finditer(text):
        good = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split("."))
        yield Span(IP, *found.span(), good, 1 if good else -1)
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = _digits(found[0])
            good = 14 <= len(digits) <= 19 and _luhn(digits)
            yield Span(CARD, *found.span(), good, 1 if good else -1)
    if "+" in text:
        for found in _PHONE.finditer(text):
            good = 10 <= len(_digits(found[0])) <= 15
            yield Span(PHONE, *found.span(), good, 1 if good else -1)


def strict_spans(text: str) -> list[Span]:
    """Spans that a strict pattern and its checks find, in order; matches of one kind never overlap."""
    return sorted((span for span in _patterned(text) if span.strict), key=lambda span: (span.start, span.kind))


def possible_spans(text: str) -> list[Span]:
    """The strict spans, and others that may be personal data and don't overlap them."""
    patterned = list(_patterned(text))
    taken = [(span.start, span.end) for span in patterned if span.strict]
    proposed = {(span.kind, span.start, span.end): span for span in patterned
                if not span.strict and span.end - span.start <= 40}
    if "at" in text and ("(" in text or "[" in text or "{" in text):
        for found in _SPELT_EMAIL.finditer(text):
            proposed[EMAIL, *found.span()] = Span(EMAIL, *found.span(), False, 0)
    for found in _NUMBER.finditer(text):
        size = found.end() - found.start()
        if 7 <= size <= 40 and found[0].count(".") != 3 and 7 <= len(_digits(found[0])) <= 15:
            proposed.setdefault((PHONE, *found.span()), Span(PHONE, *found.span(), False, 0))
    inner = np.array(sorted(taken), np.int64).reshape(-1, 2)
    # Strict spans of different kinds may overlap, so ends are made to ascend.
    starts, ends = inner[:, 0], np.maximum.accumulate(inner[:, 1]) if len(inner) else inner[:, 1]
    others = []
    for span in proposed.values():
        before = int(np.searchsorted(starts, span.end))
        if not before or ends[before - 1] <= span.start:
            others.append(span)
    return sorted([span for span in patterned if span.strict] + others, key=lambda span: (span.start, span.kind, span.end))


def _gazetteer(span: Span, text: str) -> int:
    """1 if the domain, the issuer or the calling code is a known one, -1 if it isn't."""
    own = text[span.start:span.end]
    digits = _digits(own)
    if span.kind == EMAIL:
        return 1 if _DOMAINS.search(own) else -1
    if span.kind == IP:  # of no single machine in the open network
        return -1 if re.match(r"0|10\.|127\.|192\.168\.|2[45]\d\.", own) else 1
    if span.kind == CARD:
        return 1 if _ISSUERS.fullmatch(digits) else -1
    international = own.lstrip("(").startswith("+") or digits.startswith("00")
    return (1 if _CALLING_CODES.match(digits.lstrip("0")) else -1) if international else 0


def votes_and_features(span: Span, text: str) -> tuple[int, list[int]]:
    """The labelers' votes as digits of a ternary number, and hashed features of votes, form and context."""
    own, before, after = text[span.start:span.end], text[max(0, span.start - 60):span.start], text[span.end:span.end + 30]
    words = [word.lower() for word in _WORD.findall(before)[-4:]]
    held = bool(re.search(r"[\w#/=\"'.-]$", before)) or bool(re.match(r"[\w/\"'=]|[.-]\w", after))
    votes = (span.checked, _gazetteer(span, text), 1 if _CUES[span.kind].intersection(words) else 0,
             -1 if _OTHER_CUES.intersection(words) else 0, -1 if _OTHER_FORM.fullmatch(own) else 0, -1 if held else 0)
    form = re.sub("[0-9]+", lambda run: str(len(run[0])), own) if span.kind != EMAIL else ""
    names = [f"{span.kind}", f"{span.kind} form {form}", *(f"{span.kind} vote {i} {vote}" for i, vote in enumerate(votes)),
             *(f"{span.kind} before {word}" for word in words),
             *(f"{span.kind} after {word.lower()}" for word in _WORD.findall(after)[:2])]
    return sum((vote + 1) * 3**i for i, vote in enumerate(votes)), [crc32(name.encode()) % FEATURES for name in names]


LABELERS = 6
TWO_SIDED = 2  # the strict pattern and the gazetteers
_CANDIDATE = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()),
                        ("votes", pa.int32()), ("features", pa.list_(pa.int32()))])


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, candidates``: every possible span of each row of ``docs (doc_id, text)`` with its votes."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in strings(batch, "text"):
                spans = possible_spans(text)
                rows.append([(*span[:4], *votes_and_features(span, text)) for span in spans])
            flat = [row for spans in rows for row in spans]
            columns = [pa.array(column, field.type) for column, field in zip(
                zip(*flat) if flat else [[]] * _CANDIDATE.num_fields, _CANDIDATE)]
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_CANDIDATE)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "candidates"])

    return map_texts(docs.select("doc_id", "text"), found, (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, candidates array<struct<kind:int,start:int,end:int,"
        "strict:boolean,votes:int,features:array<int>>>"))


def label_chances(votes: np.ndarray, counts: np.ndarray, two_sided: int, rounds: int = 60) -> np.ndarray:
    """Chance that a span is personal for each pattern of ``votes`` (-1, 0 or 1 by labeler), by expectation-maximisation.

    Each labeler is described by how often it casts each vote, among personal
    spans and among others.  The first ``two_sided`` labelers vote for and
    against, and their 0 says nothing; the others vote one way only, so that
    their 0 is an answer too.  The estimates start from a mild trust in every
    labeler, which also holds where the corpus says little.
    """
    cast = np.stack([votes == vote for vote in (-1, 0, 1)], axis=-1)  # pattern, labeler, vote
    cast[:, :two_sided, 1] = False
    trust = np.array([0.2, 2.0, 1.8])
    chance = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        rates = []
        for share, expected in ((chance, trust), (1 - chance, trust[::-1])):
            seen = np.tensordot(counts * share, cast, 1) + expected
            seen[:two_sided, 1] = 0
            rates.append(seen / seen.sum(axis=1, keepdims=True))
        personal = (counts @ chance + 1) / (counts.sum() + 2)
        odds = np.log(personal / (1 - personal)) + np.tensordot(
            cast, np.log((rates[0] + 1e-12) / (rates[1] + 1e-12)), 2)
        chance = 1 / (1 + np.exp(-odds))
    return chance


def fit_classifier(features: list[list[int]], chances: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on hashed features, for labels that are chances."""
    row = np.repeat(np.arange(len(features)), list(map(len, features)))
    column = np.concatenate([np.array(own, np.int64) for own in features]) if features else np.empty(0, np.int64)
    theta, mean, square = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    for step in range(1, steps + 1):
        wrong = 1 / (1 + np.exp(-np.bincount(row, theta[column], len(chances)))) - chances
        gradient = np.bincount(column, wrong[row], FEATURES) / max(len(chances), 1) + 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta


def train(found: DataFrame, max_spans: int = TRAINING_SPANS) -> np.ndarray:
    """Weights of the span classifier from the votes in ``found (doc_id, candidates)``.

    All spans count for the labelers' reliability; there are at most 3**6
    patterns of votes a kind.  The classifier learns from ``max_spans`` spans.
    """
    spans = found.select("doc_id", F.explode("candidates").alias("span")).select("doc_id", "span.*")
    chances: dict[tuple[int, int], float] = {}
    patterns = spans.groupBy("kind", "votes").count().collect()
    for kind in range(len(KINDS)):
        own = sorted((row["votes"], row["count"]) for row in patterns if row["kind"] == kind)
        if own:
            codes, counts = np.array(own, np.int64).T
            votes = codes[:, None] // 3 ** np.arange(LABELERS) % 3 - 1
            chances.update(zip(((kind, int(code)) for code in codes), label_chances(votes, counts, TWO_SIDED)))
    sample = spans.orderBy(F.xxhash64("doc_id", "start", "end", "kind"), "doc_id", "start", "end", "kind").limit(max_spans) \
        .select("kind", "votes", "features").collect()
    return fit_classifier([row["features"] for row in sample],
                          np.array([chances[row["kind"], row["votes"]] for row in sample]))


def personal_spans(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs (doc_id, text, ...)``.

    ``spans`` lists kind, start, end (in code points), whether a strict pattern
    found the span, and the classifier's score, by start and kind.  All strict
    spans are listed, and of the proposed ones those that score ``threshold`` or
    more and overlap no better one.  Null and empty texts have none; repeated
    rows and ids are judged row by row.
    """
    found = saved(candidates(docs), "possible-spans")
    weights = train(found)
    names = pa.array(KINDS)

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column("candidates").to_pylist():
                for span in spans:
                    span["score"] = float(1 / (1 + np.exp(-weights[span.pop("features")].sum())))
                kept = [span for span in spans if span["strict"]]
                likely = sorted((span for span in spans if not span["strict"] and span["score"] >= threshold),
                                key=lambda span: (span["start"], -span["score"], span["kind"]))
                if likely:
                    best = [likely[0]]
                    for before, span in pairwise(likely):
                        if span["start"] >= best[-1]["end"]:
                            best.append(span)
                        elif span["score"] > best[-1]["score"]:
                            best[-1] = span
                    kept += best
                rows.append([{**span, "kind": names[span["kind"]].as_py()}
                             for span in sorted(kept, key=lambda span: (span["start"], span["kind"], span["end"]))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.struct([
                ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()),
                ("score", pa.float64())])))], ["doc_id", "spans"])

    return found.mapInArrow(decided, (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "spans array<struct<kind:string,start:int,end:int,strict:boolean,score:double>>"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans as text."""
    found = personal_spans(Tables(spark, tables_dir).read("documents"))
    strict = F.filter("spans", lambda span: span["strict"])

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select(
        "doc_id", *[F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in KINDS],
        F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
