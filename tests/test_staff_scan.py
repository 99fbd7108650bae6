"""Scan outcomes on responses built here, and a live scan with a fake endpoint."""

import datetime as dt

from lakecurate.functions.text import STOP_TEXT
from lakecurate.plans.staff import scan
from lakecurate.sources.http_scan import http_endpoint, scan_in_waves

SCHEMA = ("request_id bigint, run_date date, id bigint, status int, body binary, error string, "
          "fetched_at timestamp")
T0 = dt.datetime(2025, 5, 5, 5, 0, 0)


def responses(spark, runs):
    rows, rid = [], 0
    for day, answers in runs.items():
        for i, (status, body) in enumerate(answers, start=1):
            rid += 1
            raw = body.encode("utf-8") if isinstance(body, str) else body
            rows.append((rid, day, i, status, raw, None if status else "timeout",
                         T0 + dt.timedelta(seconds=rid)))
    return spark.createDataFrame(rows, SCHEMA)


def outcome(spark, answers, strict=False):
    day = dt.date(2025, 5, 5)
    result, names = scan(responses(spark, {day: answers}), strict)
    r = result.first()
    return r.stop_id, r.stop_reason, r.outcome, sorted((n.id, n.name) for n in names.collect())


def test_names_before_the_stop_text_keep_white_space(spark):
    got = outcome(spark, [(200, "Ana"), (200, " João\n"), (200, STOP_TEXT), (200, "Caio")])
    assert got == (3, "stop_text", "ok", [(1, "Ana"), (2, " João\n")])


def test_status_stops_and_strict_mode(spark):
    assert outcome(spark, [(200, "Ana"), (404, "nf"), (200, "Caio")])[:3] == (2, "status_404", "ok")
    assert outcome(spark, [(200, "Ana"), (500, "err")])[2] == "ok"
    assert outcome(spark, [(200, "Ana"), (500, "err")], strict=True)[2] == "failed"


def test_failures_land_nothing(spark):
    assert outcome(spark, [(200, "Ana"), (200, "Bia")])[2:] == ("failed", [])           # never stops
    assert outcome(spark, [(200, "x " + STOP_TEXT + " y")])[:3] == (1, "stop_text", "ok")
    # Invalid UTF-8 bytes, made up for the test.
    assert outcome(spark, [(200, "Ana"), (200, b"\xc3\x28"), (200, STOP_TEXT)])[2] == "failed"
    assert outcome(spark, [(200, "Ana"), (None, None), (200, STOP_TEXT)])[2] == "failed"
    # Problems past the stop are ignored.
    assert outcome(spark, [(200, "Ana"), (200, STOP_TEXT), (None, None), (200, b"\xff")])[2:] == ("ok", [(1, "Ana")])


def test_latest_answer_counts_and_repeats_are_one(spark):
    day = dt.date(2025, 5, 5)
    df = spark.createDataFrame([
        (1, day, 1, 200, b"Ana", None, T0), (1, day, 1, 200, b"Ana", None, T0),
        (2, day, 2, 500, b"e", None, T0), (3, day, 2, 200, b"Bia", None, T0 + dt.timedelta(seconds=5)),
        (4, day, 3, 200, STOP_TEXT.encode(), None, T0),
    ], SCHEMA)
    result, names = scan(df)
    assert result.first().outcome == "ok"
    assert sorted((n.id, n.name) for n in names.collect()) == [(1, "Ana"), (2, "Bia")]


def test_live_scan_stops_at_the_first_stop_and_respects_the_maximum(spark, tmp_path):
    def fetch(i):  # a fake endpoint: names up to 37, then the stop text
        return (200, f"P{i}".encode()) if i <= 37 else (200, STOP_TEXT.encode())

    day = [dt.date(2025, 5, 5)]
    endpoint = http_endpoint(fetch, tasks=4, delay=0)
    out = scan_in_waves(spark, day, endpoint, str(tmp_path / "waves"), wave=16, max_id=1000)
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(1, 49))   # three waves of 16; the third holds the stop
    # What is stored is not asked for again.
    again = scan_in_waves(spark, day, None, str(tmp_path / "waves"), wave=16, max_id=1000)
    assert again.count() == 48
    capped = scan_in_waves(spark, day, endpoint, str(tmp_path / "capped"), wave=16, max_id=20)
    assert max(r.id for r in capped.collect()) == 20
