import hashlib

from lakecurate.llm import warc as w
from lakecurate.session import scratch_dir


def test_captures_come_back_whole(spark):
    long, other = "<p>é</p>" * 40, "x" * 100
    rows = [(5, "http://a.com/x?y", long), (3, "http://a.com/\r\nInjected: 1", long), (9, None, long), (1, "http://b", None),
            (2, "no url", ""), (4, "http://[bad", "x" * 99), (6, "http://b/", "x" * 99), (7, "http://c/", other),
            (8, "http://c/", "a\r\n\r\nb" * 200_000), (9, None, long), (None, "http://d/", other), (None, "http://e/", "own" * 50)]
    pages = spark.createDataFrame([(*row, "digest") for row in rows], "page_id long, url string, html string, digest string")
    archives = w.write_archives(pages.repartition(3), scratch_dir(spark, "warc"))
    got = w.assemble(archives).collect()
    assert len(got) == len(rows)
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [own for own, _, text in rows if (text or "") == (html or "") and own is not None]
        first = min(same) if same and len(payload) >= 100 and page_id != min(same) else None
        want.append((page_id, "response" if first is None else "revisit", first, hashlib.sha256(payload).hexdigest(),
                     payload if first is None else None))
    found = [(row.metadata.page_id, row.response.type, row.metadata.first_page_id, row.response.digest.split(":")[1],
              None if row.response.payload is None else bytes(row.response.payload)) for row in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert all(row.request.head.startswith("GET /") for row in got)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert w.assemble(w.write_archives(pages, scratch_dir(spark, "warc"))).count() == 0
