import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id
from pyspark.sql.types import NumericType

from avaluo.operators import lookup, relational, splits
from avaluo.operators.lookup import Lookup, collect_bounded, create_local_dataframe
from tests.support import collect_by_key, get_physical_plan, values


@pytest.fixture
def rows(spark):
    records = [
        (1, "a", 5.0, 1),
        (2, None, None, 0),
        (3, "b", -1.0, 1),
        (4, "a", 5.0, 0),
    ]
    return create_local_dataframe(
        spark, records, "id bigint, kind string, x double, flag int"
    )


def test_features_are_selected_by_name_range_and_type(rows):
    select = relational.select_features
    assert select(rows, keep=["x", "*"], drop=["kind"]).columns == ["x", "id", "flag"]
    assert select(rows, between=("kind", "flag"), of_type=NumericType).columns == [
        "x",
        "flag",
    ]
    assert select(rows, keep=["x"], suffix="_raw").columns == ["x_raw"]


def test_keep_rows_and_drop_rows_are_complementary(rows):
    assert values(relational.keep_rows(rows, "x > 0"), "id") == [1, 4]
    assert values(relational.drop_rows(rows, "x > 0"), "id") == [2, 3]


def test_features_are_joined_by_key(spark, rows):
    features_df = create_local_dataframe(
        spark, [(1, 0.5), (9, 0.7)], "id bigint, y double"
    )
    joined_df = relational.join_features(rows, features_df, "id", default=0)
    assert collect_by_key(joined_df, "id", "y") == {1: 0.5, 2: 0, 3: 0, 4: 0}
    assert collect_by_key(joined_df, "id", "x")[2] is None
    unmatched_df = relational.drop_by_keys(rows, features_df.union(features_df), "id")
    assert sorted(values(unmatched_df, "id")) == [2, 3, 4]


def test_tagged_union_can_be_split_by_tag(rows):
    union_df = relational.union_with_tag(
        {"train": rows, "test": rows.drop("x").limit(1)}
    )
    assert relational.filter_by_tag(union_df, "train").collect() == rows.collect()
    assert values(relational.filter_by_tag(union_df, "test"), "x") == [None]


def test_top_k_and_extremes(rows):
    top_df = relational.top_k(rows, [desc("x"), "id"], 2)
    assert collect_by_key(top_df, "rank", "id") == {1: 1, 2: 4}
    extremes_df = relational.extremes(rows.dropna(), ["x", "id"], 1)
    assert collect_by_key(extremes_df, "extreme", "id") == {"low": 3, "high": 4}


def test_top_k_ranks_globally_when_limit_is_optimized_away(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ranked_df = relational.top_k(session.range(500), [desc("id")], 500)
    assert collect_by_key(ranked_df, "id", "rank") == {
        key: 500 - key for key in range(500)
    }


def test_salted_join_spreads_only_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids_df = session.range(9000, numPartitions=8)
    skewed_df = ids_df.selectExpr("int(IF(id % 2 = 0, 0, id % 99)) AS key")
    joined_df = lookup.salted_join(
        skewed_df, session.range(99).toDF("key"), ["key"], "inner"
    )
    partitions_by_key = (
        joined_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("key")
        .task
    )
    assert partitions_by_key.size().sum() == 9000
    assert (
        partitions_by_key.nunique()[0] > 2
        and partitions_by_key.nunique()[1:].eq(1).all()
    )


def test_ranks_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = relational.with_rank(session.range(500), [desc("id")])
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_by_key(ranked_df, "id", "rank") == {
        key: 500 - key for key in range(500)
    }
    assert relational.with_rank(session.range(0), ["id"]).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_lookup_over_broadcast_limit_uses_equivalent_salted_join(
    spark, rows, how, limit, monkeypatch
):
    lookup_df = create_local_dataframe(
        spark, [("a", 1), ("c", 2), (None, 3)], "kind string, code int"
    )
    broadcast = Lookup.of(lookup_df, ["kind"])
    monkeypatch.setattr(lookup, limit, 2)
    salted = Lookup.of(lookup_df, ["kind"])

    assert broadcast.small and "BroadcastHashJoin" in get_physical_plan(
        broadcast.join(rows, how)
    )
    assert not salted.small and "_salt" in get_physical_plan(salted.join(rows, how))
    columns = broadcast.join(rows, how).columns
    expected = sorted(rows.join(lookup_df, "kind", how).select(columns).collect())
    assert sorted(broadcast.join(rows, how).collect()) == expected
    assert sorted(salted.join(rows, how).collect()) == expected


def test_lookup_without_keys_adds_constants(spark, rows):
    joined_df = Lookup.of(rows.agg(F.max("x").alias("top")), []).join(rows)
    assert values(joined_df, "top") == [5] * 4 and "Join" not in get_physical_plan(
        joined_df
    )
    with pytest.raises(ValueError, match="exactly one row"):
        Lookup.of(rows, [])


def test_collect_bounded_raises_when_row_limit_is_exceeded(rows):
    assert len(collect_bounded(rows, 4, "rows")) == 4
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(rows, 3, "rows")


def test_splits_and_samples_are_deterministic_by_key(spark):
    ids_df = spark.range(20_000)
    train_ids, holdout_ids = (
        set(values(df, "id")) for df in splits.holdout_split(ids_df, "id", 0.25)
    )
    assert len(holdout_ids) == pytest.approx(5000, abs=250)
    assert len(train_ids | holdout_ids) == len(train_ids) + len(holdout_ids) == 20_000
    assert holdout_ids < set(
        values(splits.holdout_split(ids_df.repartition(3), "id", 0.3)[1], "id")
    )

    sample_ids = set(values(splits.sample_rows(ids_df, "id", 0.05), "id"))
    assert sample_ids == set(
        values(splits.sample_rows(ids_df.repartition(5), "id", 0.05), "id")
    )
    assert len(sample_ids) == pytest.approx(1000, abs=120)
    assert len(sample_ids & holdout_ids) == pytest.approx(250, abs=70)
