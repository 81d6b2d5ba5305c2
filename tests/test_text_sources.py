"""Reading records from CSV and JSON text: by name, and with bad ones kept apart. All records are made up."""

from __future__ import annotations

import csv
import io
import os

import pytest

from ballast.jobs import portfolio
from ballast.jobs.common import warehouse_key
from ballast.sources.records import csv_fields, csv_records, csv_value, position_records
from ballast.sources.typed_scan import MissingColumnError, typed_scan
from pyspark.sql import functions as F

HEADER = "benchmark_id,as_of_date,note,daily_return"
FILES = "file_id long, portfolio_id long, format string, content string"


def table(folder, text, fmt="csv", name="part"):
    path = folder / f"daily_returns.{fmt}"
    path.mkdir(exist_ok=True)
    (path / f"{name}.{fmt}").write_text(text)
    return str(folder)


def test_csv_columns_match_by_name(spark, tmp_path):
    where = table(tmp_path, f'{HEADER}\nEQ_1,2026-01-02,"a, b",0.01\nEQ_2,2026-01-05,,\nEQ_3,2026-01-06,x,NaN\n')
    got = typed_scan(spark, "daily_returns", where, "csv")
    assert [tuple(map(str, r)) for r in got.collect()] == [
        ("2026-01-02", "EQ_1", "0.01"), ("2026-01-05", "EQ_2", "None"), ("2026-01-06", "EQ_3", "None")]


@pytest.mark.parametrize("fmt, text", [("csv", "benchmark_id,as_of_date\nEQ_1,2026-01-02\n"),
                                       ("json", '{"benchmark_id": "EQ_1", "as_of_date": "2026-01-02"}\n')])
def test_missing_column_raises(spark, tmp_path, fmt, text):
    with pytest.raises(MissingColumnError, match="daily_return"):
        typed_scan(spark, "daily_returns", table(tmp_path, text, fmt), fmt)


@pytest.mark.parametrize("fmt, good, bad", [
    ("csv", "EQ_1,2026-01-02,x,0.01", {"EQ_2,2026-01-02,x,1%": "daily_return is not a double: 1%",
                                       "EQ_3,someday,x,0.1": "as_of_date is not a date: someday", "EQ_4,2026-01-02": "the record is broken"}),
    ("json", '{"daily_return": 0.01, "as_of_date": "2026-01-02", "benchmark_id": "EQ_1"}',
     {'{"daily_return": "1%", "benchmark_id": "EQ_2"}': "daily_return is not a double: 1%", '{"daily_return": 0.': "the record is broken"})])
def test_bad_records_are_quarantined_or_fail_the_read(spark, tmp_path, fmt, good, bad):
    lines = [good, *bad] if fmt == "json" else [HEADER, good, *bad]
    where, aside = table(tmp_path, "\n".join(lines) + "\n", fmt), str(tmp_path / "aside")
    assert [(str(r["as_of_date"]), r["benchmark_id"], r["daily_return"]) for r in typed_scan(
        spark, "daily_returns", where, fmt, quarantine=aside).collect()] == [("2026-01-02", "EQ_1", 0.01)]
    kept = spark.read.parquet(aside).collect()
    assert sorted(r["reason"] for r in kept) == sorted(bad.values()) and all(r["file"].endswith(f"part.{fmt}") for r in kept)
    with pytest.raises(Exception, match="is not a|is broken"):
        typed_scan(spark, "daily_returns", where, fmt).collect()


def test_files_with_other_column_order_are_not_mixed_up(spark, tmp_path):
    table(tmp_path, "benchmark_id,as_of_date,daily_return\nEQ_1,2026-01-02,0.01\n")
    where = table(tmp_path, "daily_return,as_of_date,benchmark_id\n0.02,2026-01-02,EQ_2\n", name="second")
    with pytest.raises(Exception, match="(?i)header"):
        typed_scan(spark, "daily_returns", where, "csv").collect()


def test_csv_text_splits_as_the_standard_reader_does(spark):
    texts = ['a,b\n1,"x, ""y""\nz"\n\n,\n"",""\n', 'q\r\n"a\r\nb",c\r\nlast', '"a"b,c"d"e,"f"\n', "one", "\ufeffx,y\n1,2", ",".join(["1", '"2"'] * 3000)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = rows.orderBy("i").select(F.transform(csv_records(F.col("text")), lambda r: F.transform(csv_fields(r), csv_value))).collect()
    for text, (records,) in zip(texts, got, strict=True):
        want = [r for r in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")) if r]
        assert [[v.removesuffix("\r") for v in r] for r in records] == want


def test_each_fault_has_its_reason(spark):
    files = [(1, 7, "csv", ' Quantity,SYMBOL ,price\n 1.5 , abc ,\n,x,1\n1,,1\n1e3,x,1\n1,x,"1,5"\n1,x\n1,x,"2\n3,y,4'),
             (2, 7, "csv", "symbol,price\nabc,1"), (3, 7, "json", '\n{"Symbol": "a", "quantity": 2.50, "PRICE": null}\n[1]\n{"symbol": "a"} {}\n{\'symbol\': 1}'),
             (4, 7, "csv", None), (5, 7, None, " \n"), (6, 7, "csv", "symbol,quantity\n")]
    got = {(r["file_id"], r["record"]): r for r in position_records(spark.createDataFrame(files, FILES)).collect()}
    assert {k: r["reason"] for k, r in got.items() if r["rejected"]} == {
        (1, 2): "no quantity", (1, 3): "no symbol", (1, 4): "quantity is not a number: 1e3", (1, 5): "price is not a number: 1,5",
        (1, 6): "2 fields instead of 3", (1, 7): "a quote stays open", (2, 0): "the header lacks symbol or quantity",
        (3, 2): "not a JSON object", (3, 3): "not a JSON object", (3, 4): "not a JSON object", (4, 0): "the file is empty", (5, 0): "the file is empty"}
    assert (got[1, 1]["symbol"], got[1, 1]["quantity"], got[1, 1]["price"]) == ("ABC", 1.5, None)
    assert (got[3, 1]["symbol"], got[3, 1]["quantity"], got[3, 1]["price"]) == ("A", 2.5, None) and got[1, 7]["raw"].startswith('1,x,"2')


def test_files_are_imported_once(spark, tmp_path):
    spark.conf.set("ballast.output.dir", str(tmp_path / "out"))
    try:
        source = str(tmp_path / "wh" / "broker_files.parquet")
        one, two = (1, 7, "csv", "symbol,quantity\na,1\nb,x"), (2, 8, "json", '{"symbol": "c", "quantity": "3"}')
        for files, records in (([one, one], 2), ([one, one], 2), ([one, two], 3), ([two], 3)):
            spark.createDataFrame(files, FILES).withColumn("received_at", F.lit(None).cast("timestamp")).write.mode("overwrite").parquet(source)
            assert portfolio.broker_file_import(spark, str(tmp_path / "wh")).count() == records
        kept = tmp_path / "out" / "broker_files" / warehouse_key(str(tmp_path / "wh"))
        stopped = kept / "batch=stopped" / "rejected=false"
        os.makedirs(stopped)
        (stopped / "part-0.parquet").write_bytes(b"left by a run that was stopped")
        assert portfolio.broker_file_import(spark, str(tmp_path / "wh")).where("rejected").count() == 1
    finally:
        spark.conf.unset("ballast.output.dir")
