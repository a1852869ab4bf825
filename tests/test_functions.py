"""Column functions on small invented rows, including odd ones."""

from __future__ import annotations

import pytest

from spendscore.functions import (
    compact_key,
    normalize_name,
    normalize_names,
    parse_amount,
    parse_amount_exact,
    period_mean,
    ratio,
    split_first_space,
    unit_key,
)


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_unit_key_folds_case_padding_tab_and_suffix(spark):
    names = [" North County ", "north county", "NORTH", "North\t", "north", None, "County", "Red  Bay county"]
    got = [r[0] for r in _one_col(spark, names).select(unit_key("v")).collect()]
    assert got == ["north", "north", "north", "north", "north", None, "county", "red  bay"]


def test_compact_key_joins_spelling_variants(spark):
    # Invented unit names spelled two ways each.
    pairs = [("Red Bay", "Redbay"), ("East/Vale", "East Vale"), ("Ol’dan", "Oldan")]
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(compact_key(unit_key("a")).alias("a"), compact_key(unit_key("b")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_parse_amount(spark):
    # Made-up cells, including a deliberately misread digit ("1,2O0,000") and fused amounts.
    values = ["12,345,678,901", "-", "1,000 2,000", None, "", "1.5", "-5", "1,2O0,000", "007"]
    got = [r[0] for r in _one_col(spark, values).select(parse_amount("v")).collect()]
    assert got == [12345678901.0, None, None, None, None, None, None, None, 7.0]
    nil = [r[0] for r in _one_col(spark, ["-", "1,000", "x"]).select(parse_amount("v", nil_as_zero=True)).collect()]
    assert nil == [0.0, 1000.0, None]


def test_parse_amount_exact_overflow_is_null(spark):
    got = [r[0] for r in _one_col(spark, ["99999999999999999999", "123"]).select(parse_amount_exact("v")).collect()]
    assert got == [None, 123]


def test_split_first_space(spark):
    values = ["1,000 20", "- 20", "7", None, "  a   b c ", "- -"]
    a, b = split_first_space("v")
    got = [tuple(r) for r in _one_col(spark, values).select(a, b).collect()]
    assert got == [("1,000", "20"), ("-", "20"), ("7", None), (None, None), ("a", "b c"), ("-", "-")]


def test_ratio_zero_and_null_denominators(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (None, 2.0), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, None, 1.5]


def test_period_mean_null_and_overflow(spark):
    df = spark.createDataFrame([(1, 2, None), (2000000000, 2000000000, 2000000000)], "a int, b int, c int")
    got = [r[0] for r in df.select(period_mean(["a", "b", "c"])).collect()]
    assert got == [None, 2e9]


def test_normalize_names():
    assert normalize_name("Rate (Per 1,000 Units)") == "rate_per_1_000_units"
    assert normalize_name("Unnamed: 0") == "unnamed:_0"
    assert normalize_name("Unnamed_0") == "unnamed_0"
    assert normalize_name("Y2019") == "y2019"
    assert normalize_name("2019") == "2019"
    with pytest.raises(ValueError):
        normalize_names(["A B", "a_b"])
