import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakecurate.llm import token_alignment as t

FOLDER = os.environ["TOKENIZER_DIR"]


def slow_alignments(texts):
    """Encodes whole texts and compares every A token with every B token."""
    plain = Tokenizer.from_file(os.path.join(FOLDER, t.BYTE_VOCABULARY))
    plain.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(FOLDER, t.PIECE_VOCABULARY))
    found = []
    for text in texts:
        ids = [plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        sizes = [[len(bytes(map(t._byte_alphabet().__getitem__, plain.id_to_token(i)))) for i in ids[0]],
                 [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in ids[1]]]
        ends = [np.cumsum(own).tolist() for own in sizes]
        if not text or "▁" in text:
            found.append(([], []))
            continue
        groups, links, low = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            high = [own.index(end) + 1 for own in ends]
            groups.append("|".join(",".join(map(str, ids[side][low[side]:high[side]])) for side in (0, 1)))
            low = high
        for a, a_end in zip(ids[0], ends[0]):
            links += [(a, b) for b, b_end in zip(ids[1], ends[1]) if a_end == b_end]
        found.append((groups, links))
    return found


def test_matches_whole_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(t, "COUNTED_LINKS", 500)
    dice = random.Random(6)
    pool = ["the", "Straße", " ", "  ", "\n", "\r\n", ";\r", "\t", "x1", "don't", "的字", "\xa0", "\x00", "😀", "éa", "();", "<0x41>", "</s>"]
    texts = [dice.choice([" ", ""]).join(dice.choice(pool) for _ in range(dice.randrange(40))) for _ in range(150)]
    texts += [None, "", " ", "end ", "\n", " \n x", "a▁b c", "word " * 3000, "same", "same"]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, links int")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    want = slow_alignments(texts)
    counts = Counter(link for _, links in want for link in links)
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    rows = t.document_alignments(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        groups, links = want[row.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (row.n_groups, row.groups_sha256) == (len(groups), digest), texts[row.doc_id]
        assert row.n_a == sum(len(group.split("|")[0].split(",")) for group in groups)
        assert row.n_b == sum(len(group.split("|")[1].split(",")) for group in groups)
        assert row.n_links == len(links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_memory_is_bounded_by_the_pieces_aligned_at_once(monkeypatch):
    vocabularies = os.path.join(FOLDER, t.BYTE_VOCABULARY), os.path.join(FOLDER, t.PIECE_VOCABULARY)
    sizes, align = [], t.Aligner.align
    monkeypatch.setattr(t.Aligner, "align", lambda self, pieces: sizes.append(len(pieces)) or align(self, pieces))
    t._aligner.cache_clear()
    _, cache = t._aligner(*vocabularies)
    pieces = [f" word{i}" for i in range(2 * t.ALIGNED_PIECES + 1)]
    known = cache.values_of([pieces])
    assert sorted(sizes) == [1, t.ALIGNED_PIECES, t.ALIGNED_PIECES]
    assert all(known[piece] for piece in pieces)
    t._aligner.cache_clear()


def test_words_get_the_ids_of_the_whole_tokenizer():
    aligner = t.Aligner(os.path.join(FOLDER, t.BYTE_VOCABULARY), os.path.join(FOLDER, t.PIECE_VOCABULARY))
    plain = Tokenizer.from_file(os.path.join(FOLDER, t.BYTE_VOCABULARY))
    pieces = [" " + head + tail for head in ("word", "Straße", "ñandú", "l", "don", "x1", "的a", "")
              for tail in ("", ".", "...", "'t", "'", "!'s", "_x", '");', "~`|", ".\nA", "\u0301")]
    assert aligner._byte_ids(pieces) == [plain.encode(piece, add_special_tokens=False).ids for piece in pieces]


def test_groups_break_where_both_sides_end():
    start, end = np.array([0, 0, 1, 3, 3, 4]), np.array([1, 3, 3, 4, 6, 6])
    assert t.coalesce(start, end).tolist() == [0, 0, 0, 1, 1, 1]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert t.document_alignments(spark, str(tmp_path)).count() == 0
