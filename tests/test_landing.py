"""Landing CSV reads, external tables, sinks and the staged load, on hand-written files."""

from __future__ import annotations

import os
from urllib.parse import unquote

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stratum.operators.load import halve_copies, run_load
from stratum.operators.sinks import append_table, ensure_database, replace_table
from stratum.session import unique_name
from stratum.sources.landing import file_headers, header_check, read_source, register_external
from stratum.spec import STOCK_GROUP, TableSpec

SPEC = TableSpec("widget", "area.widgets", ("WidgetID", "Name", "Note"))


def _write(lake, year, month, name, text):
    folder = os.path.join(lake, SPEC.directory, f"year={year}", f"month={month}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def _lake(scratch):
    lake = os.path.join(scratch, "lake")
    # Made-up landing files: wrong header names, quoting, spaces, NULL text, Unicode.
    _write(lake, "2013", "01", "a.csv",
           'x,y,z\n1,"Plain, with comma","say ""hi"""\n2, spaced ,NULL\n3,,\n')
    _write(lake, "2013", "01", "b.csv", 'anything\n4,Ünïcode,"back\\slash"\n4,Ünïcode,"back\\slash"\n')
    _write(lake, "2013", "12", "c.csv", "WidgetID,Name,Note\n005,\"\",x\n")
    _write(lake, "2014", "01", "d.csv", "WidgetID,Name,Note\n6,later,y\n")
    return lake


def test_read_binds_by_position_and_keeps_text(spark, scratch):
    rows = read_source(spark, SPEC, _lake(scratch), ("year=2013/month=*",)).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == sorted([
        ("1", "Plain, with comma", 'say "hi"', "2013", "01"),
        ("2", " spaced ", "NULL", "2013", "01"),
        ("3", None, None, "2013", "01"),
        ("4", "Ünïcode", "back\\slash", "2013", "01"),
        ("4", "Ünïcode", "back\\slash", "2013", "01"),
        ("005", None, "x", "2013", "12"),
    ])


def test_only_selected_years_are_listed(spark, scratch):
    df = read_source(spark, SPEC, _lake(scratch), ("year=2014/month=*",))
    assert all("year=2014" in f for f in df.inputFiles())
    assert [tuple(r) for r in df.collect()] == [("6", "later", "y", "2014", "01")]


def test_month_predicate_prunes_folders(spark, scratch):
    df = read_source(spark, SPEC, _lake(scratch), ("year=2013/month=*",)).where(F.col("month") == "12")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert df.count() == 1


def test_malformed_line_fails_and_keeps_old_table(spark, scratch):
    lake = _lake(scratch)
    db = ensure_database(spark, unique_name("t"), os.path.join(scratch, "db"))
    table = f"{db}.raw_widget"
    replace_table(read_source(spark, SPEC, lake, ("year=2014/month=*",)), table)
    _write(lake, "2013", "02", "bad.csv", "h\n7,too,many,fields\n")
    with pytest.raises(Exception):
        replace_table(read_source(spark, SPEC, lake, ("year=2013/month=*",)), table)
    assert [r[0] for r in spark.table(table).collect()] == ["6"]


def test_glob_without_match_fails(spark, scratch):
    with pytest.raises(Exception):
        read_source(spark, SPEC, _lake(scratch), ("year=2099/month=*",)).collect()


def test_staged_load_doubles_and_reruns(spark, scratch):
    lake = _lake(scratch)
    db = ensure_database(spark, unique_name("t"), os.path.join(scratch, "db"))
    spec = SPEC.with_globs("year=2013/month=*")
    assert run_load(spark, spec, lake, db).count() == 12
    assert run_load(spark, spec, lake, db).count() == 12
    assert run_load(spark, spec, lake, db, append=False).count() == 6
    raw = run_load(spark, spec, lake, db)
    assert sorted(map(tuple, halve_copies(raw).collect())) == sorted(
        map(tuple, read_source(spark, spec, lake).collect()))
    append_table(read_source(spark, spec, lake), f"{db}.raw_widget")
    assert spark.table(f"{db}.raw_widget").count() == 18


def test_load_plan_has_no_shuffle_or_python(spark, scratch):
    df = read_source(spark, SPEC, _lake(scratch), ("year=2013/month=*",))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_external_table_redeclared_sees_new_folders(spark, scratch):
    lake = _lake(scratch)
    name = unique_name("ext_widget")
    assert register_external(spark, SPEC, lake, ("year=2014/month=*",), name=name).count() == 1
    _write(lake, "2014", "02", "e.csv", "h\n8,new,z\n")
    assert register_external(spark, SPEC, lake, ("year=2014/month=*",), name=name).count() == 2


def test_persistent_external_table_reads_selected_partitions(spark, scratch):
    lake = _lake(scratch)
    db = ensure_database(spark, unique_name("t"), os.path.join(scratch, "db"))
    ext = register_external(spark, SPEC, lake, ("year=2013/month=*",), database=db, persistent=True)
    assert ext.count() == 6
    assert sorted({r["year"] for r in ext.collect()}) == ["2013"]


def test_header_check_flags_wrong_names(spark, scratch):
    rows = {os.path.basename(r["file_path"]): r for r in header_check(spark, SPEC, _lake(scratch)).collect()}
    assert rows["a.csv"]["first_mismatch"] == 1 and not rows["a.csv"]["matches"]
    assert rows["c.csv"]["matches"] and rows["c.csv"]["first_mismatch"] is None


def test_headers_are_read_from_odd_files(spark, scratch):
    lake, long = os.path.join(scratch, "odd lake"), "x" * 10_000
    for name, text in {"empty.csv": "", "a b%20.csv": "WidgetID,Name\r\n1,é\r\n", "no end.csv": "é,b", "long.csv": f"{long}\n{long}", "blank.csv": "\n1,2\n"}.items():
        _write(lake, "2013", "01", name, text)
    found = {os.path.basename(unquote(r["file_path"])): r["header"] for r in file_headers(spark, SPEC, lake).collect()}
    assert found == {"a b%20.csv": "WidgetID,Name", "no end.csv": "é,b", "long.csv": long, "blank.csv": ""}


def test_a_load_counts_its_source_while_it_replaces(spark, scratch):
    db = ensure_database(spark, unique_name("t"), os.path.join(scratch, "db"))
    counted = Observation()
    assert run_load(spark, SPEC.with_globs("year=2013/month=*"), _lake(scratch), db, counted=counted).count() == 12
    assert counted.get == {"source_rows": 6}


def test_spec_columns_are_declared_strings():
    assert STOCK_GROUP.all_columns == ("StockGroupID", "StockGroupName", "LastEditedBy", "year", "month")
    assert {f.dataType.simpleString() for f in STOCK_GROUP.schema().fields} == {"string"}
