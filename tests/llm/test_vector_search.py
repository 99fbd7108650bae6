import math
import random

import pytest

from lakecurate.llm import vector_search as v


def slow_search(rows, queries, k):
    usable = [(i, [math.floor(1024 * x) for x in vector]) for i, vector in rows
              if i is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for query_id, query in ((i, vector) for i, vector in usable if i in queries):
        scored = sorted((-sum(a * b for a, b in zip(query, vector)), i) for i, vector in usable
                        if i != query_id and len(vector) == len(query))
        found |= {(query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return found


@pytest.mark.parametrize("size", [3, 200_000])
def test_matches_all_inner_products(spark, monkeypatch, size):
    dice = random.Random(size)
    monkeypatch.setattr(v, "LEAF_ROWS", 8)
    rows = [(i, [round(dice.gauss(0, size)) / 4 for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[i - 400][1]) for i in range(400, 420)]  # copies tie
    rows += [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [math.nan] * 6), (601, [math.inf] * 6), (None, [1.0] * 6),
             (700, [1.0, 2.0]), (701, [3.0, 4.0]), (800, []), (900, [0.0] * 6)]
    frame = spark.createDataFrame([(*row, "score") for row in rows], "vec_id long, embedding array<double>, score string")
    vectors = frame.select("vec_id", v.quantised(v.F.col("embedding")).alias("vector")).repartition(3)
    got = v.top_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == slow_search(rows, set(range(0, 1000, 100)), 10)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1, 2])], "vec_id long, vector array<long>")
    assert v.top_neighbours(vectors, vectors.limit(0)).count() == 0
    assert v.top_neighbours(vectors.limit(0), vectors).count() == 0
    assert v.top_neighbours(vectors, vectors).count() == 0
