"""Multi-run behaviour of the lake jobs: marks, reruns, missing inputs and schema drift."""

import datetime as dt
import os

import pytest

from lakecurate.lake import Lake
from lakecurate.operators.sinks import MissingInput, require_data_files
from lakecurate.plans import category as cat
from lakecurate.plans.extract import completed_mark, extract_sales, land_extract, read_landing, sales_mark
from lakecurate.plans.lake import landed_folders, marks, sales_landings
from lakecurate.plans.sales_runs import daily_sales_run, ingest_sales_day, read_bronze
from lakecurate.sources.database import SALES_SOURCE_SCHEMA

RUN = dt.date(2025, 5, 10)
FILES = "path string, size_bytes bigint, modified timestamp"


def listing(spark, paths):
    return spark.createDataFrame([(p, 10, dt.datetime(2025, 5, 1)) for p in paths], FILES)


def source(spark):
    return spark.createDataFrame([
        (1, 7, 1, dt.date(2025, 4, 30), 10.0, None), (2, 7, 1, dt.date(2025, 5, 2), 20.0, 'nota "x"\nlinha'),
        (3, 8, None, None, None, ""), (4, 9, 2, dt.date(2025, 5, 9), -5.0, None)], SALES_SOURCE_SCHEMA)


@pytest.mark.parametrize("paths,bound", [
    ([], None),
    (["raw/2025-05-09/funcionario.json"], None),
    (["raw/2025-05-01/s000/venda.json", "raw/2025-05-05/s000/venda.json", "raw/2025-05-09/funcionario.json"],
     dt.date(2025, 5, 2)),
    (["raw/2025-05-10/s000/venda.json"], None),                      # a first-day rerun is still a full extract
    (["raw/2025-05-07/s000/venda.json.bak", "raw/tmp/s000/venda.json", "raw/2025-05-08/s000/venda.JSON",
      "raw/2025-05-01/s000/venda.json"], dt.date(2025, 4, 28)),       # strays are ignored
])
def test_mark_and_bound(spark, paths, bound):
    extract, got = extract_sales(source(spark), listing(spark, paths), RUN)
    assert got == bound
    expected = {1, 2, 3, 4} if bound is None else {i for i, day in [(1, 30), (2, 2), (4, 9)]
                                                   if dt.date(2025, 4 if day == 30 else 5, day) >= bound}
    assert {r.id_venda for r in extract.collect()} == expected


def test_marks_table_never_uses_a_landing_as_its_own_mark(spark):
    dates = spark.createDataFrame([(dt.date(2025, 5, 1),), (dt.date(2025, 5, 5),)], "landing_date date")
    got = {r.run_date: (r.mark, r.full_extract) for r in marks(dates, dt.date(2025, 5, 5)).collect()}
    assert got == {dt.date(2025, 5, 1): (None, True), dt.date(2025, 5, 5): (dt.date(2025, 5, 1), False)}


def test_daily_run_rerun_gives_the_same_tables(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    files = listing(spark, ["raw/2025-05-01/s000/venda.json"])
    first = sorted(map(tuple, daily_sales_run(spark, source(spark), files, lake, RUN).collect()))
    again = sorted(map(tuple, daily_sales_run(spark, source(spark), files, lake, RUN).collect()))
    assert first == again
    assert read_bronze(spark, lake).count() == 3     # one batch (ids 1, 2 and 4), not appended twice
    assert sales_mark(files, RUN) == dt.date(2025, 5, 1)


def test_two_sources_of_one_date_both_stay_and_an_empty_rerun_clears_its_own(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    sales = source(spark)
    daily_sales_run(spark, sales.where("id_venda = 1"), None, lake, RUN, "north")
    both = daily_sales_run(spark, sales.where("id_venda = 2"), None, lake, RUN, "south")
    assert {r.id_venda for r in both.collect()} == {1, 2}
    left = daily_sales_run(spark, sales.where("id_venda = 99"), None, lake, RUN, "north")
    assert {r.id_venda for r in left.collect()} == {2}


def test_next_run_starts_from_what_the_last_one_finished(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    daily_sales_run(spark, source(spark), None, lake, RUN)
    next_run = RUN + dt.timedelta(days=2)
    land_extract(source(spark), lake, RUN + dt.timedelta(days=1))     # landed, but never reached bronze
    assert completed_mark(spark, lake, next_run) == RUN
    assert completed_mark(spark, lake, RUN) is None
    daily_sales_run(spark, source(spark), None, lake, next_run)
    landed = read_landing(spark, lake.raw(next_run, "venda", "s000"))
    assert {r.id_venda for r in landed.collect()} == {4}              # since 7 May
    found = {r.landing_date for r in sales_landings(landed_folders(spark, lake)).collect()}
    assert found == {RUN, RUN + dt.timedelta(days=1), next_run}


def test_corrected_rerun_leaves_no_old_quarantine_rows(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    schema = "path string, run_date date, line_no bigint, line string"
    broken = spark.createDataFrame([("raw/2025-05-10/s000/venda.json", RUN, 1, "{not json")], schema)
    mended = spark.createDataFrame([("raw/2025-05-10/s000/venda.json", RUN, 1,
                                     '{"id_venda": 1, "data_venda": "2025-05-01", "venda": 5}')], schema)
    assert ingest_sales_day(broken, lake, RUN)["quarantine"] == 1
    assert ingest_sales_day(mended, lake, RUN) == {"bronze": 1, "quarantine": 0, "marks": 1}
    assert spark.read.parquet(lake.quarantine("venda")).count() == 0


def test_missing_inputs_fail_before_writing(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    raw = spark.createDataFrame([], "path string, run_date date, line_no bigint, line string")
    with pytest.raises(MissingInput):
        ingest_sales_day(raw, lake, RUN)
    os.makedirs(tmp_path / "lake" / "bronze" / "categoria")
    (tmp_path / "lake" / "bronze" / "categoria" / "notes.txt").write_text("not data")
    with pytest.raises(MissingInput):
        require_data_files(spark, lake.bronze("categoria"))
    drops = spark.createDataFrame([(dt.date(2025, 5, 1), 0, 1, "Livros")],
                                  "run_date date, row_seq bigint, id bigint, nome_categoria string")
    with pytest.raises(MissingInput):
        cat.ingest_drop(drops, lake, RUN)


def test_category_history_with_schema_drift(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    old = spark.createDataFrame([(dt.date(2025, 5, 1), 0, 1, "Livros"), (dt.date(2025, 5, 1), 1, 2, "Jogos"),
                                 (dt.date(2025, 5, 1), 2, 2, "Games")],
                                "run_date date, row_seq bigint, id bigint, nome_categoria string")
    new = spark.createDataFrame([(dt.date(2025, 5, 2), 0, 1, "Leitura", "papel"),
                                 (dt.date(2025, 5, 2), 1, 3, "Calçados", None)],
                                "run_date date, row_seq bigint, id bigint, nome_categoria string, descricao string")
    cat.ingest_drop(old, lake)
    cat.ingest_drop(new, lake)
    got = sorted(map(tuple, cat.rebuild_category_silver(spark, lake).select("id", "nome_categoria", "descricao")
                     .collect()))
    assert got == [(1, "Leitura", "papel"), (2, "Jogos", None), (3, "Calçados", None)]


def test_append_batch_reports_rows_written_and_reruns_replace_the_batch(spark, tmp_path):
    from lakecurate.operators.sinks import append_batch
    path = str(tmp_path / "history")
    day1 = spark.createDataFrame([(1, dt.date(2025, 5, 1)), (2, dt.date(2025, 5, 1))], "id bigint, run_date date")
    day2 = spark.createDataFrame([(3, dt.date(2025, 5, 2))], "id bigint, run_date date")
    empty = spark.createDataFrame([], "id bigint, run_date date")
    assert append_batch(day1, path, observe=True) == 2
    assert append_batch(day2, path, observe=True) == 1
    assert append_batch(day1, path, observe=True) == 2          # a rerun replaces its own batch
    assert append_batch(empty, path, observe=True) == 0
    assert append_batch(day2, path) is None
    got = sorted((r["id"], r["run_date"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, dt.date(2025, 5, 1)), (2, dt.date(2025, 5, 1)), (3, dt.date(2025, 5, 2))]


def test_json_array_files_read_as_records(spark, tmp_path):
    from lakecurate.operators.sinks import read_json_records
    folder = tmp_path / "landing"
    folder.mkdir()
    # A pretty-printed array over many lines, a single object, and an empty array.
    (folder / "a.json").write_text('[\n  {"id": 1, "name": "Ana"},\n  {"id": 2, "name": null},\n'
                                   '  {"id": 3, "name": "Jos\\u00e9", "extra": true}\n]\n')
    (folder / "b.json").write_text('{"id": 4, "name": "  Bia "}')
    (folder / "c.json").write_text('[]')
    got = sorted(tuple(r) for r in read_json_records(spark, str(folder), "id bigint, name string").collect())
    assert got == [(1, "Ana"), (2, None), (3, "José"), (4, "  Bia ")]
    (folder / "d.json").write_text('[{"id": 5, "name": "x"},')
    with pytest.raises(Exception):
        read_json_records(spark, str(folder), "id bigint, name string").collect()


def test_bronze_write_reports_what_each_stage_stored(spark, tmp_path):
    from lakecurate.plans.sales_runs import backfill_sales_bronze
    raw = spark.createDataFrame([
        ("raw/2025-05-01/s000/venda.json", dt.date(2025, 5, 1), 1,
         '[{"id_venda": 1, "data_venda": "2025-05-01", "venda": 5}, {"id_venda": 2}]'),
        ("raw/2025-05-01/s000/venda.json", dt.date(2025, 5, 1), 2, "{not json"),
        ("raw/2025-05-02/s000/venda.json", dt.date(2025, 5, 2), 1, '{"id_venda": null, "data_venda": "31/12/2025"}'),
    ], "path string, run_date date, line_no bigint, line string")
    lake = Lake(str(tmp_path / "lake"))
    written = backfill_sales_bronze(raw, lake)
    assert written == {"bronze": read_bronze(spark, lake).count(),
                       "quarantine": spark.read.parquet(lake.quarantine("venda")).count(),
                       "marks": 2}
    assert written["bronze"] == 3 and written["quarantine"] == 3


def test_replay_resumes_after_a_stop(spark, tmp_path):
    import json

    from pyspark.sql import functions as F

    from lakecurate.plans.sales import SILVER_COLUMNS, typed_sales
    from lakecurate.plans.sales_runs import latest_with_lineage, replay_landings, replay_report
    days = [dt.date(2025, 5, d) for d in (1, 2, 4, 5)]
    lines = []
    for i, day in enumerate(days):
        for sale in range(1, 6):
            rec = {"id_venda": sale, "id_funcionario": 7, "id_categoria": 1,
                   "data_venda": str(dt.date(2025, 4, 28) + dt.timedelta(days=(sale + i) % 6)), "venda": sale * 10 + i}
            lines.append((f"raw/{day}/s000/venda.json", day, sale, json.dumps(rec)))
    raw = spark.createDataFrame(lines, "path string, run_date date, line_no bigint, line string")
    lake = Lake(str(tmp_path / "lake"))
    replay_landings(spark, raw.where(F.col("run_date") <= F.lit(days[1])), lake)     # stops after two dates
    root = lake.silver("venda_replay")
    first = {d.name for d in (tmp_path / "lake" / "silver" / "venda_replay").iterdir() if d.name.startswith("as_of=")}
    assert first == {f"as_of={d}" for d in days[:2]}
    report = replay_landings(spark, raw, lake)                                          # resumes
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, replay_report(raw).collect()))
    typed = typed_sales(raw)
    for day in days:
        state = spark.read.parquet(f"{root}/as_of={day}").select(*SILVER_COLUMNS)
        want = latest_with_lineage(typed.where(F.col("run_date") <= F.lit(day))).select(*SILVER_COLUMNS)
        assert sorted(map(tuple, state.collect())) == sorted(map(tuple, want.collect()))
