import random
import re

import xxhash

from lakecurate.llm.components import connected_components
from lakecurate.llm.simhash import close_pairs, keep_one_of_each_group, near_duplicate_groups


def slow_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def test_groups_match_all_pairs(spark):
    dice = random.Random(3)
    words = ["alpha", "Beta", "GAMMA", "délta", "Étan", "epsilon", "zeta", "eta", "theta", "iota"]
    texts = []
    for _ in range(25):
        base = [dice.choice(words) for _ in range(dice.randrange(1, 200))]
        for _ in range(4):
            edited = list(base)
            edited[dice.randrange(len(edited))] = dice.choice(words)
            texts.append(dice.choice([" ", "\n", "  ", "\x0b"]).join(edited))
    texts += [None, "", " \n", "one", "two words", "Two\twords", "a\xa0b c d", texts[0], "long " * 20000]
    rows = [(i, text, 9) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[3], (None, texts[0], 1)], "doc_id long, text string, repeated int")
    prints = {i: slow_fingerprint(text) for i, text, _ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = slow_components(prints, linked)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.bits, row.component_id) == (signed(prints[row.doc_id]), want[row.doc_id])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(want.values()))
    assert kept.where("doc_id IS NULL").count() == 1


def test_pairs_at_every_distance(spark):
    dice = random.Random(5)
    prints = {}
    for _ in range(60):
        base = dice.getrandbits(64)
        for flips in range(6):
            for bit in dice.sample(range(64), flips):
                base ^= 1 << bit
            prints[len(prints)] = base
    frame = spark.createDataFrame([(i, signed(bits)) for i, bits in prints.items()], "node long, bits long")
    got = {tuple(sorted(row)) for row in close_pairs(frame).collect()}
    assert got == {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 199)]
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long"))
           .collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert keep_one_of_each_group(docs).count() == 0
