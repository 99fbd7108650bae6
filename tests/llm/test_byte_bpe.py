import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from lakecurate.llm import byte_bpe
from lakecurate.llm.text_units import SPLIT_PATTERN


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_matches_the_reference_encoder_and_decodes_back(spark, rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    dice = random.Random(7)
    texts = ["".join(dice.choice(" \n\t\x1c\xa0\u3000ab'sé1!的x") for _ in range(dice.randrange(60)))
             for _ in range(500)]
    texts += ["", None, "a" * 5000, "ab" * 3000, "=" * 700, " " * 3000 + "x", "<|endoftext|>", "I'll   go \n now ",
              "".join(dice.choice("abcdethe") for _ in range(9000)), "the end", "the end"]
    docs = spark.createDataFrame([(i, text, b"ids") for i, text in enumerate(texts)] + [(None, "no id", b"")],
                                 "doc_id long, text string, ids binary")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, rank_file), rank_file).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.round_trip(docs, rank_file).count() == 0


def test_small_unit_cache_changes_nothing(rank_file):
    bpe = byte_bpe.ByteBpe.from_file(rank_file)
    texts = ["one two three", "two three four", "five"] * 3
    tight = byte_bpe.UnitEncoder(bpe.encode_units, cache_bytes=1)
    roomy = byte_bpe.UnitEncoder(bpe.encode_units)
    assert [tight.encode_all([text])[0] for text in texts] == roomy.encode_all(texts)
