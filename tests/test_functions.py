"""Column functions and operators on small hand-made rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stresslens.functions import band, ceil_double, round_half_up, safe_ratio, split_words
from stresslens.functions.parsing import cell_reason, parse_strict, valid_whole
from stresslens.operators.aggregates import arg_max, arg_min
from stresslens.operators.profile import describe, histogram
from stresslens.operators.ranking import number_rows, sample_n, top_k
from stresslens.operators.scaling import min_max_scale
from stresslens.plans.cohorts import stress_category
from stresslens.recipes import ACTIVITY, PERFORMANCE5, PERFORMANCE6, RATIO


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (0.575,), (-1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [1.01, 0.29, 0.58, -1.01, None]


def test_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.2,), (0.2000001,), (0.6,), (1.0,), (1.1,), (None,)], "x double")
    got = [r[0] for r in df.select(band("x", ACTIVITY)).collect()]
    assert got == ["Very Low Activity", "Very Low Activity", "Low Activity", "Moderate Activity",
                   "Very High Activity", None, None]
    got = [r[0] for r in df.select(band("x", PERFORMANCE6)).collect()]
    assert got == ["Failing", "Low", "Low", "Good", "Excellent", None, None]
    got = [r[0] for r in df.select(band("x", PERFORMANCE5)).collect()]
    assert got == ["Very Poor", "Poor", "Poor", "Good", "Excellent", "Excellent", None]


def test_ratio_buckets_round_before_banding(spark):
    df = spark.createDataFrame([(0.6, 0.4), (0.3, 0.0), (1.0, 0.5), (0.2, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(band(safe_ratio("a", "b"), RATIO)).collect()]
    assert got == ["[1.5 - 2.0)", "[0.0 - 0.5)", "2.0+", "[0.0 - 0.5)"]


def test_stress_category(spark):
    # Made-up label texts, including dirty ones.
    vals = ["0", "1", "2", " 1", "2.0", "x", "-1", "7", "", None, "NaN", "99999999999999999999999999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(stress_category(F.col("s"))).collect()]
    assert got == ["Low", "Moderate", "High", "Moderate", "Low", "Low", "High", "High", "Low", "Low", "Low", "High"]


def test_valid_whole_and_reasons(spark):
    # Made-up answer texts, including dirty ones.
    vals = ["3", " 3", "3 ", "2.0", "2.5", "9", "-1", "bad", "", " ", None, "NaN", "nan", "\t3", "+3", "03"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select(valid_whole("s", 0, 5).alias("v"), cell_reason("s", 0, 5).alias("r")).collect()
    assert [r["v"] for r in rows] == [3.0, 3.0, 3.0, 2.0, None, None, None, None, None, None, None, None, None,
                                      None, 3.0, 3.0]
    assert [r["r"] for r in rows] == [None, None, None, None, "not_whole", "out_of_range", "out_of_range",
                                      "non_numeric", "missing", "missing", "missing", "missing", "missing",
                                      "non_numeric", None, None]


def test_parse_strict_fails_on_bad_text(spark):
    df = spark.createDataFrame([("1",), ("x",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_strict("s", "int")).collect()


def test_ceil_double(spark):
    df = spark.createDataFrame([(8.3,), (7.0,), (-1.5,)], "x double")
    assert [r[0] for r in df.select(ceil_double("x")).collect()] == [9.0, 7.0, -1.0]


def test_scaling_divide_multiply_and_constant(spark):
    df = spark.createDataFrame([(0, 7, 1), (3, 7, None), (5, 7, 2)], "a int, c int, n int")
    got = min_max_scale(df, ["a", "c", "n"]).collect()
    assert [r["a"] for r in got] == [0.0, 0.6, 1.0]
    assert [r["c"] for r in got] == [0.0, 0.0, 0.0]
    assert [r["n"] for r in got] == [0.0, None, 1.0]
    mult = min_max_scale(df, ["a"], formula="multiply").collect()
    assert mult[1]["a"] == 3 * (1 / 5)


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    r = describe(df, ["x"]).first()
    assert (r["count"], r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    single = describe(spark.createDataFrame([(5,)], "x int"), ["x"]).first()
    assert single["std"] is None


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(2,), (2,), (None,)], "x int")
    rows = histogram(df, ["x"], bins=20).orderBy("bin").collect()
    assert len(rows) == 20 and sum(r["count"] for r in rows) == 2
    assert rows[0]["lower"] == 1.5 and rows[10]["count"] == 2
    df = spark.createDataFrame([(0,), (5,), (1,)], "x int")
    rows = histogram(df, ["x"], bins=20).orderBy("bin").collect()
    assert rows[19]["count"] == 1 and rows[4]["count"] == 1 and rows[0]["count"] == 1


def test_arg_max_ties_go_to_later_row(spark):
    df = spark.createDataFrame([(1, 2012, 7.4), (2, 2012, 6.6), (3, 1994, 6.6)], "line_no long, year int, rating double")
    assert arg_max(df, ["year", "line_no"]).first()["line_no"] == 2
    assert arg_min(df, [F.col("rating"), -F.col("line_no")]).first()["line_no"] == 3
    assert arg_max(df.filter("false"), ["year"]).count() == 0


def test_number_rows_with_a_hot_key(spark):
    rows = [(i, 2000 if i % 3 else 1990) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "line_no long, year int")
    got = number_rows(df, ["year", "line_no"], partitions=4).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 301))
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(r["line_no"], r["year"]) for r in got] == expected


def test_top_k_and_sample(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(20)], "id long, g int")
    top = top_k(df, 3, [F.desc("g"), F.asc("id")]).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 3), (2, 7), (3, 11)]
    a = {r["id"] for r in sample_n(df, 5, 1, ["id"]).collect()}
    b = {r["id"] for r in sample_n(df.repartition(3), 5, 1, ["id"]).collect()}
    assert len(a) == 5 and a == b
    assert sample_n(df.limit(2), 5, 1, ["id"]).count() == 2


def test_split_words_keeps_exact_tokens(spark):
    # Made-up lines with composed and decomposed accents.
    df = spark.createDataFrame([("ka Ka ka,",), ("café café",)], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [["ka", "Ka", "ka,"], ["café", "café"]]


def test_spread_only_when_fewer_parts_than_cores(spark):
    from stresslens.operators.partitioning import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores + 1)
    assert spread(many) is many
    assert sorted(r[0] for r in spread(one).collect()) == list(range(100))


def test_numbers_must_fill_the_whole_text(spark):
    """Made-up cells with stray line ends and numbers beyond the precision of a double."""
    vals = ["5\r", "5\n", "99999999999999999999", "3.00000000000000000001", "3.000"]
    rows = spark.createDataFrame([(v,) for v in vals], "s string").select(
        valid_whole("s", 0, 9).alias("v"), cell_reason("s", 0, 9).alias("r")).collect()
    assert [(r["v"], r["r"]) for r in rows] == [
        (None, "non_numeric"), (None, "non_numeric"), (None, "out_of_range"), (None, "not_whole"), (3.0, None)]


def test_only_one_carriage_return_is_dropped(spark):
    from stresslens.functions.text import strip_line_end
    df = spark.createDataFrame([("a,b\r\r",), ("a,b,,\r",), ("a\r\n",)], "s string")
    assert [r[0] for r in df.select(strip_line_end("s")).collect()] == ["a,b\r", "a,b", "a\r\n"]


def test_read_back_check_sees_a_value_that_moved_to_a_null_neighbour(spark):
    from stresslens.sources.sinks import same_rows
    df = spark.createDataFrame([(None, 1), (2, 3)], "a int, b int")
    moved = spark.createDataFrame([(1, None), (2, 3)], "a int, b int")
    assert same_rows(df, df.orderBy("b")) and not same_rows(df, moved)


def test_duplicates_tell_nulls_and_neighbours_apart(spark):
    from stresslens.operators.profile import duplicate_counts
    rows = [("a", "bc"), ("ab", "c"), (None, "x"), ("x", None), (None, "x"), ("-", "x")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert duplicate_counts(df, {"n": ["a", "b"]}).first()["n"] == 1
