"""Scalar functions, LIBSVM round trip and small helpers."""

from __future__ import annotations

import tempfile

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from marquee.functions import (
    amount_from_text,
    clean_cast,
    date_spine,
    film_id_from_url,
    month_spine,
    parse_amount,
    parse_duration,
    parse_percent,
    parse_release_day,
    symmetric_accuracy,
)
from marquee.functions.titles import apply_aliases, title_key
from marquee.sources.libsvm import read_libsvm, write_libsvm


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_amounts(spark):
    assert one(spark, parse_amount, "0.57万") == 5700
    assert one(spark, parse_amount, " 1.2亿 ") == 120000000
    assert one(spark, parse_amount, "88") == 88
    assert one(spark, parse_amount, "--") is None
    assert one(spark, parse_amount, "\t5万\u3000") == 50000
    assert one(spark, parse_amount, "0.123456789亿") == 12345678
    assert one(spark, amount_from_text, "约 7221.17万") == 72211700
    assert one(spark, amount_from_text, "无") is None
    assert one(spark, parse_percent, "12.34%") == 0.1234
    assert one(spark, parse_release_day, "点映") == 0 and one(spark, parse_release_day, "12") == 12


def test_text(spark):
    assert one(spark, parse_duration, "1小时35分") == 135 and one(spark, parse_duration, "未知") is None
    assert one(spark, film_id_from_url, "/film/1484/boxoffice") == "1484"
    assert one(spark, clean_cast, ["甲．乙", "丙", "甲．乙", "丙丁"], "v array<string>") == ["甲·乙", "丙"]
    assert one(spark, clean_cast, ["甲", "乙"], "v array<string>") == ["甲", "乙"]
    acc = spark.range(1).select(symmetric_accuracy(F.lit(6.0), F.lit(4.0)).alias("a")).first()["a"]
    assert abs(acc - 80.0) < 1e-9


def test_titles(spark):
    # Made-up alias rules in the style of a rules table.
    rules = [(r"\s*（3D）", ""), (r"^\s+|\s+$", ""), ("：", ":"), (r"（[^（）]*）", "")]
    aliased = one(spark, lambda c: apply_aliases(c, rules), " 星海：归来（3D）（2016）")
    assert aliased == "星海:归来"
    assert one(spark, lambda c: title_key(c, ["之"]), "Star 星海之2: 归来!") == "星海归来"
    assert one(spark, lambda c: title_key(c, []), "All Latin 2") == ""


def test_spines(spark):
    row = spark.range(1).select(
        date_spine(F.lit("2019-01-30"), F.lit("2019-02-02")).alias("d"),
        date_spine(F.lit("20190203"), F.lit("20190201"), fmt="yyyyMMdd").alias("empty"),
        month_spine(F.lit("2011-11"), F.lit("2012-02")).alias("m"),
    ).first()
    assert row["d"] == ["2019-01-30", "2019-01-31", "2019-02-01", "2019-02-02"]
    assert row["empty"] == [] and row["m"] == ["2011-11", "2011-12", "2012-01"]


def test_libsvm_round_trip(spark):
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    df = spark.createDataFrame([(7.5, SparseVector(6, [0, 4], [1.0, 1.0])), (2.0, SparseVector(6, [], []))], schema)
    path = tempfile.mkdtemp(prefix="marquee-libsvm-") + "/data"
    write_libsvm(df, path)
    back = sorted((r["label"], r["features"].indices.tolist()) for r in read_libsvm(spark, path, 6).collect())
    assert back == [(2.0, []), (7.5, [0, 4])]
    ids = read_libsvm(spark, path, 6, view="ids").schema["id"].dataType.simpleString()
    assert ids == "bigint"
