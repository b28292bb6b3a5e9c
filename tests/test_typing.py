"""Parsing rules of the typing layer, on hand-made odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from stratum.functions.typing import duck_parse, failing, parse, parsed_rows, quarantine, sound, typed


def _one(spark, text, type_name):
    df = spark.createDataFrame([(text,)], "v string")
    return df.select(parse(F.col("v"), type_name).alias("x")).first()["x"]


def test_missing_values_become_null(spark):
    for text in (None, "", "   ", "NULL", " null ", "Null"):
        assert _one(spark, text, "bigint") is None
        assert _one(spark, text, "decimal(18,2)") is None


def test_integers_and_decimals(spark):
    assert _one(spark, " 0042 ", "bigint") == 42
    assert _one(spark, "-7", "int") == -7
    assert _one(spark, "1.5", "int") is None
    assert _one(spark, "12345678901234567890", "bigint") is None
    assert _one(spark, "13.00", "decimal(18,2)") == Decimal("13.00")
    assert _one(spark, "-.5", "decimal(18,2)") == Decimal("-0.50")
    assert _one(spark, "1,79", "decimal(18,2)") is None
    assert _one(spark, "N/A", "int") is None


def test_booleans_dates_timestamps_binary(spark):
    assert _one(spark, "True", "boolean") is True
    assert _one(spark, " 0", "boolean") is False
    assert _one(spark, "yes", "boolean") is None
    assert _one(spark, "2015-02-28", "date") == dt.date(2015, 2, 28)
    assert _one(spark, "2015-02-30", "date") is None
    assert _one(spark, "2015-2-3", "date") is None
    assert _one(spark, "9999-12-31 23:59:59.9999999", "timestamp_ntz") == dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
    assert _one(spark, "2014-06-18 11:57:57", "timestamp_ntz") == dt.datetime(2014, 6, 18, 11, 57, 57)
    assert _one(spark, "2014-06-18T11:57:57", "timestamp_ntz") is None
    assert _one(spark, "0x0aFF", "binary") == bytearray(b"\x0a\xff")
    assert _one(spark, "0xABC", "binary") is None


def test_text_keeps_everything_but_null_text(spark):
    assert _one(spark, "  a b ", "string") == "  a b "
    assert _one(spark, "", "string") == ""
    assert _one(spark, " NULL", "string") is None


def test_quarantine_names_first_bad_column_and_rows_add_up(spark):
    types = {"id": "bigint", "qty": "int", "price": "decimal(18,2)", "note": "string"}
    rows = [("1", "2", "3.50", "ok"), ("2", "N/A", "1,5", "bad qty first"), ("3", None, "NULL", None),
            ("x", "1", "1", "bad id"), ("4", "4", "4", "ok"), ("4", "4", "4", "ok")]
    df = spark.createDataFrame(rows, "id string, qty string, price string, note string")
    good, bad = typed(df, types), quarantine(df, types)
    assert good.count() + bad.count() == len(rows)
    assert sorted((r["id"], r["bad_column"]) for r in bad.collect()) == [("2", "qty"), ("x", "id")]
    assert good.where("id = 4").count() == 2


def test_duckdb_form_agrees(spark):
    values = ["12", " 12 ", "1.5", "-3", "NULL", "", "abc", "2015-01-01", "2015-13-01", "0x0a", "True", "0"]
    con = duckdb.connect()
    for t in ("bigint", "decimal(18,2)", "date", "boolean", "binary"):
        for v in values:
            want = con.execute(f"SELECT {duck_parse('v', t)} FROM (SELECT CAST($1 AS VARCHAR) AS v)", [v]).fetchone()[0]
            got = _one(spark, v, t)
            if isinstance(got, bytearray):
                got = bytes(got)
            assert got == want, (t, v, got, want)


def test_each_value_is_parsed_once(spark):
    rows = spark.range(3).select(F.col("id").cast("string").alias("a"), F.lit("2015-01-01").alias("b"), F.col("id").cast("string").alias("c"))
    types = {"a": "bigint", "b": "string", "c": "decimal(18,2)"}
    for result in (typed(rows, types), quarantine(rows, types)):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
    assert typed(rows, types).count() == 3


def test_rows_parsed_once_split_into_both_results(spark):
    types = {"id": "bigint", "note": "string"}
    rows = spark.createDataFrame([("1", "NULL"), ("x", " a "), (None, "b"), ("1", "NULL")], "id string, note string")
    parsed = parsed_rows(rows, types).persist()
    found = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert found(sound(parsed, types)) == found(typed(rows, types)) == [(1, None), (1, None), (None, "b")]
    assert found(failing(parsed, types)) == found(quarantine(rows, types)) == [("x", " a ", "id")]
    for part in (sound(parsed, types), failing(parsed, types)):
        assert "RLIKE" not in part._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    parsed.unpersist()
