"""Readers and writers: CSV round trips, text lines, literal rows, SQL over views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stresslens.functions import fields_at, format_fields, split_fields, trim_all
from stresslens.sources import (
    drop_header,
    fingerprint,
    fingerprinted,
    from_rows,
    read_csv,
    read_csv_back,
    read_lines,
    read_part,
    run_sql,
    same_rows,
    write_csv,
    write_split,
)


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="src-", dir="/tmp")


def test_csv_round_trip_strings_inferred_and_typed(spark):
    rows = [(1, "Ana", 85.0, True), (2, "Bo", 45.5, False), (3, None, None, None)]
    df = from_rows(spark, rows, "id int, name string, grade double, passed boolean")
    path = os.path.join(_tmp(), "grades")
    write_csv(df, path)
    with pytest.raises(AnalysisException):  # an earlier output is never replaced
        write_csv(df.limit(1), path)
    assert read_csv(spark, path).dtypes == [("id", "string"), ("name", "string"), ("grade", "string"), ("passed", "string")]
    inferred = read_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["grade"] == "double"
    back = read_csv_back(spark, path, df.schema)
    assert same_rows(df, back)
    assert fingerprint(df).first()["rows"] == 3


def test_a_written_table_is_checked_by_what_was_seen_while_writing(spark):
    """Made-up rows: without a key, twice the same, all NULL, and none at all."""
    df = from_rows(spark, [(None, 0.5), (1, 0.1), (1, 0.1), (None, None)], "id int, score double")
    for i, rows in enumerate((df, df.limit(0), df.filter("id > 5").repartition(3))):
        path = os.path.join(_tmp(), f"scores{i}")
        noted, seen = fingerprinted(rows)
        write_csv(noted, path)
        back = read_csv_back(spark, path, df.schema)
        assert seen.get == fingerprint(rows).first().asDict()
        assert same_rows(seen, back) and not same_rows(seen, back.union(df.limit(1)))


def test_typed_headerless_csv_trims_and_fails_fast(spark):
    folder = _tmp()
    with open(os.path.join(folder, "films.csv"), "w") as f:
        f.write("1995, Alpha ,8.3\n2000,Beta,7.8")
    films = read_csv(spark, folder, "year int, title string, rating double", header=False, strict=True, trim=True)
    assert [tuple(r) for r in films.orderBy("year").collect()] == [(1995, "Alpha", 8.3), (2000, "Beta", 7.8)]
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write("20x4,Gamma,6.0\n")
    with pytest.raises(Exception):
        read_csv(spark, folder, "year int, title string, rating double", header=False, strict=True).collect()


def test_read_lines_and_sql_over_a_view(spark):
    folder = _tmp()
    with open(os.path.join(folder, "words.txt"), "w") as f:
        f.write("a b\n\nc\n")
    lines = read_lines(spark, folder)
    assert sorted(r["value"] for r in lines.collect()) == ["", "a b", "c"]
    out = run_sql(spark, "SELECT count(*) AS n FROM lines WHERE value <> ''", lines=lines)
    assert out.first()["n"] == 2


def test_split_write_reads_parts_even_when_empty(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, side string")
    path = os.path.join(_tmp(), "split")
    schema = write_split(df, path, "side")
    assert [r["id"] for r in read_part(spark, path, schema, "side", "a").collect()] == [1]
    assert read_part(spark, path, schema, "side", "c").count() == 0


def test_format_fields(spark):
    df = spark.createDataFrame([(1.005, 2)], "a double, b int")
    got = df.select(format_fields(["a", "b"], places=2, width=6, sep="|")).first()[0]
    assert got == "1.01  |2.00  "  # JVM formatting rounds the shortest decimal form half up
    assert df.select(format_fields([F.col("b")])).first()[0] == "2.00"


def test_drop_header_and_fields_by_position(spark):
    # Made-up CSV lines with the header repeated mid-file.
    lines = spark.createDataFrame([("a,b,c",), ("1, 2,3",), ("a,b,c",), ("4,5",)], "value string")
    body = drop_header(lines, "a,b,c")
    got = body.select(*fields_at(trim_all(split_fields("value")), {"first": 0, "third": 2, "last": -1})).collect()
    assert [tuple(r) for r in got] == [("1", "3", "3"), ("4", None, "5")]
