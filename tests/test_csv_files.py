"""CSV files of unknown types and column orders; all lines are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from conftest import duck, same_rows
from stresslens.plans.csv_files import LOAD_UNTYPED_UPLOADS_SQL, column_types, load_columns, load_untyped_uploads, stress_by_answer


def _lines(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string").repartition(4)


FILES = {
    "a": ["id, Score,note\r", "1, 2.5,\r", "3,4, x y ,surplus\r", "id, Score,note\r", "-7\r"],
    "b": ["note,id,,score", "5,9999999999,,NaN", "007,1,,-1"],
    "c": ["id"],
}


def test_types_per_file_and_in_common(spark):
    found = {(r["file_name"], r["position"]): tuple(r)[2:] for r in column_types(_lines(spark, FILES)).collect()}
    assert found == {
        ("a", 0): ("id", "int", "bigint"), ("a", 1): ("Score", "double", "double"), ("a", 2): ("note", "string", "string"),
        ("b", 0): ("note", "int", "string"), ("b", 1): ("id", "bigint", "bigint"), ("b", 2): ("", None, None), ("b", 3): ("score", "string", "string"),
        ("c", 0): ("id", None, "bigint")}


def test_all_files_load_as_one_table(spark):
    types = {"Score": "double", "id": "bigint", "note": "string", "": None, "score": "string"}
    table = load_columns(_lines(spark, FILES), types)
    assert table.dtypes[2:] == [("Score", "double"), ("id", "bigint"), ("note", "string"), ("_3", "string"), ("score_4", "string")]
    assert [tuple(r) for r in table.orderBy("file_name", "line_no").collect()] == [
        ("a", 2, 2.5, 1, None, None, None), ("a", 3, 4.0, 3, "x y", None, None), ("a", 5, None, -7, None, None, None),
        ("b", 2, None, 9999999999, "5", None, "NaN"), ("b", 3, None, 1, "007", None, "-1")]


def test_untyped_uploads_match_sql(spark, sf001):
    same_rows([tuple(r) for r in load_untyped_uploads(spark, sf001).collect()], duck(LOAD_UNTYPED_UPLOADS_SQL, sf001))


def test_column_order_makes_no_difference(spark):
    folder = tempfile.mkdtemp(prefix="layouts-", dir="/tmp")
    for name, text in {"a.csv": "sleep,stress_level,load\n1,2,5\n1,9,x\n", "b.csv": "load,sleep,stress_level\r\n5, 1,0\r\n6,2\r\n", "c.csv": "sleep\n"}.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    codebook = spark.createDataFrame([("sleep", 0, 2), ("load", 0, 5), ("stress_level", 0, 2)], "column_name string, min_value int, max_value int")
    found = sorted(tuple(r) for r in stress_by_answer(spark, folder, codebook).collect())
    assert found == [("load", 5, 2, 1.0), ("sleep", 1, 3, 1.0), ("sleep", 2, 1, None)]
