import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakecurate.llm import token_files as t
from lakecurate.session import scratch_dir


@pytest.mark.parametrize("count, top", [(0, 1), (1, 0), (1, 10**12), (1000, 900), (3000, 10**9), (600, 600)])
def test_elias_fano_round_trip(count, top):
    dice = random.Random(count)
    values = np.array(sorted(dice.randint(0, top) for _ in range(count)), np.int64)
    coded = t.EliasFano.from_bytes(t.EliasFano.encode(values).to_bytes())
    assert coded.values(0, count).tolist() == values.tolist()
    for low, high in [sorted(dice.choices(range(count + 1), k=2)) for _ in range(20)]:
        assert coded.values(low, high).tolist() == values[low:high].tolist()
    for k in dice.sample(range(count), min(count, 50)):
        assert coded.select(k) == values[k]
    assert len(coded.to_bytes()) <= 32 + count * (2 + max(1, top // max(count, 1)).bit_length()) / 8


def test_files_match_the_library(spark, monkeypatch):
    monkeypatch.setattr(t, "BATCH_BYTES", 400)
    monkeypatch.setattr(t, "READ_DOCUMENTS", 7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], t.VOCABULARY_FILE)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    dice = random.Random(4)
    texts = [" ".join(dice.choice(["the", "Straße", "\n\n", "\n", " \n", "x1", "don't", "  ", "的", "\x85", "\x1c", "\t"]) for _ in range(dice.randrange(80)))
             for _ in range(60)] + [None, "", "<|endoftext|>", "word " * 5000, "Title \nBody text", " ", "end "]
    rows = [(7 * i - 100, text, "ids") for i, text in enumerate(texts)]
    shuffled = dice.sample(rows, len(rows)) + [rows[5], (None, "no id", "")]
    docs = spark.createDataFrame(shuffled, "doc_id long, text string, start string").repartition(5)
    files = t.write_token_files(docs, path, scratch_dir(spark, "tokens"))
    got = sorted(t.read_token_files(files).collect(), key=lambda row: row.start)
    start = 0
    want = [(None, "no id")] + sorted([row[:2] for row in [*rows, rows[5]]], key=lambda row: row[0])
    assert len(got) == len(want)
    for row, (doc_id, text) in zip(got, want):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, t.END_ID]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    first = files.orderBy("part").first()
    stored = t.TokenFile(first.uri)
    assert stored.document(0).tolist() == np.frombuffer(got[0].ids, "<u4").tolist()
    assert stored.document(3).tolist() == np.frombuffer(got[3].ids, "<u4").tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], t.VOCABULARY_FILE)
    assert t.read_token_files(t.write_token_files(docs, path, scratch_dir(spark, "tokens"))).count() == 0
