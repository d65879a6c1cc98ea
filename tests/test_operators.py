"""The reusable operators on small tables with known answers."""

from pyspark.sql import functions as F

from wardstats.functions import fill_zero, flag_equals, threshold_flag
from wardstats.operators import aggregates as agg
from wardstats.operators import ordering, relational


def test_row_filters(spark):
    df = spark.createDataFrame([(1, None, 3), (None, 2, 1), (3, 4, 5)], "a long, b long, c long")
    assert relational.rows_with_nulls(df, ["a", "b"]).count() == 2
    assert relational.rows_with_key(df, "a").count() == 2
    assert relational.rows_out_of_order(df, "b", "c").count() == 1
    assert relational.project_columns(df, [("c", "z"), "a"]).columns == ["z", "a"]


def test_lookup_join_null_safe_and_multiplying(spark):
    fact = spark.createDataFrame([(1, "x"), (None, "y")], "k long, v string")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n")], "k long, d string")
    plain = sorted((r["v"], r["d"]) for r in relational.lookup_join(fact, dim, "k").collect())
    assert plain == [("x", "a"), ("x", "b"), ("y", None)]
    safe = sorted((r["v"], r["d"]) for r in relational.lookup_join(fact, dim, "k", True).collect())
    assert safe == [("x", "a"), ("x", "b"), ("y", "n")]


def test_child_metrics_before_and_after_the_join(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    child = spark.createDataFrame([(1, 5.0), (1, None), (None, 1.0)], "k long, x double")
    early = relational.attach_child_metrics(parent, child, "k", {"n": F.count(F.lit(1))},
                                            zero_fill=["n"])
    assert sorted((r["k"], r["n"]) for r in early.collect()) == [(1, 2), (1, 2), (2, 0)]
    late = relational.join_then_aggregate(parent, child, "k", ["k"],
                                          {"n": F.count("x"), "rows": F.count(F.lit(1))})
    assert sorted((r["k"], r["n"], r["rows"]) for r in late.collect()) == [(1, 2, 4), (2, 0, 1)]


def test_orphan_null_modes(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    assert relational.orphan_rows(child, parent, "k", "match").count() == 1
    assert relational.orphan_rows(child, parent, "k", "orphan").count() == 2
    assert relational.orphan_rows(child, parent, "k", "ignore").count() == 1


def test_grouped_and_whole_table_aggregates(spark):
    df = spark.createDataFrame([("a", 1, 0.125), ("a", None, 0.135), ("b", 3, None)],
                               "g string, n int, x double")
    assert {r["g"]: r["rows"] for r in agg.group_count(df, ["g"]).collect()} == {"a": 2, "b": 1}
    assert {r["g"]: r["v"] for r in agg.group_distinct(df, ["g"], {"v": "n"}).collect()} == \
        {"a": 1, "b": 1}
    assert {r["g"]: r["s"] for r in agg.group_sum(df, ["g"], {"s": "n"}).collect()} == \
        {"a": 1, "b": 3}
    assert {r["g"]: r["c"] for r in agg.group_count_if(
        df, ["g"], {"c": F.col("x").isNull()}).collect()} == {"a": 0, "b": 1}
    med = {r["g"]: r["median"] for r in agg.group_median(df, ["g"], "x").collect()}
    assert abs(med["a"] - 0.13) < 1e-12 and med["b"] is None
    assert agg.table_totals(df, {"rows": F.count(F.lit(1))}).first()["rows"] == 3


def test_surplus_rows_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k long")
    assert df.select(agg.surplus_rows(df, "k")).first()[0] == 3
    dups = {r["k"]: r["copies"] for r in agg.duplicate_keys(df, "k").collect()}
    assert dups == {1: 3, None: 2}


def test_sorting_top_k_ranks_and_unions(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, None)], "id long, v long")
    assert [r["id"] for r in ordering.sort_report(df, [("v", "desc"), "id"]).collect()] == \
        [2, 3, 1, 4]
    top = ordering.top_k(df, [("v", "desc"), "id"], 2).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 2), (2, 3)]
    ranked = ordering.rank_within(df.withColumn("g", F.lit(0)), ["g"], "v", 1)
    assert sorted(r["id"] for r in ranked.collect()) == [2, 3]
    assert ordering.stack_results([df, df]).count() == 8
    rows = ordering.metrics_to_rows(spark.range(1).select(F.lit(2).alias("a"), F.lit(3).alias("b")),
                                    {"a": "first", "b": "second"}).collect()
    assert [(r["metric"], r["value"], r["definition"]) for r in rows] == \
        [("a", 2.0, "first"), ("b", 3.0, "second")]


def test_flag_expressions(spark):
    df = spark.createDataFrame([("Abnormal", None), (None, 2)], "f string, n int")
    got = df.select(flag_equals("f").alias("a"), fill_zero("n", "int").alias("z"),
                    threshold_flag(F.col("n") > 1).alias("t")).collect()
    assert [(r["a"], r["z"], r["t"]) for r in got] == [(True, 0, 0), (False, 2, 1)]


def test_feature_joins_time_spans_and_means(spark):
    import datetime as dt

    base = spark.createDataFrame([(1,), (2,)], "k long")
    f1 = spark.createDataFrame([(1, "a")], "k long, x string")
    f2 = spark.createDataFrame([(2, 5)], "k long, y long")
    got = sorted(tuple(r) for r in relational.join_features(base, [f1, f2], "k").collect())
    assert got == [(1, "a", None), (2, None, 5)]
    t = spark.createDataFrame([("g", dt.datetime(2150, 1, 2), dt.datetime(2150, 1, 3)),
                               ("g", dt.datetime(2150, 1, 1), None)],
                              "g string, s timestamp_ntz, e timestamp_ntz")
    span = agg.group_time_span(t, ["g"], "s", "e").first()
    assert (span["first_time"], span["last_time"]) == (dt.datetime(2150, 1, 1),
                                                        dt.datetime(2150, 1, 3))
    m = spark.createDataFrame([("g", 0.12), ("g", 0.13), ("g", None)], "g string, x double")
    assert agg.group_mean(m, ["g"], "x").first()["mean"] == 0.12
