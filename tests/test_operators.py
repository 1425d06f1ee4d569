"""Operators match their built-in Spark equivalents and distribute a skewed key that holds a third of the rows."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from cartwheel.behaviour.audiences import similar_products
from cartwheel.operators import overlap
from cartwheel.operators.graph import connected_components
from cartwheel.operators.merge import (
    assign_missing_ids,
    find_unmatched_rows,
    prune_by_bloom_filter,
    prune_by_range,
)
from cartwheel.operators.ordered import (
    explode_count,
    with_running_aggregates,
    with_running_aggregates_by_range,
    with_next,
    with_previous,
)
from cartwheel.operators.overlap import overlapping_pairs
from cartwheel.operators.skew import join_on, skew_join
from cartwheel.sources.scratch import materialize
from tests.support.fixtures import ids, settings

# Disable AQE so that shuffle partitions are not coalesced and tests can inspect the row distribution.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 500 END AS key"
    return spark.range(0, 12_000, numPartitions=32).selectExpr(
        "id", key_expr, "hash(id) % 100 AS amount"
    )


def collect_multiset(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def get_max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spark, as_if_large, skewed, how, null_safe):
    lookup_df = spark.sql(
        "VALUES (0L, 'a'), (0L, 'b'), (5L, 'c'), (NULL, 'd') AS labels (key, label)"
    )
    expected_df = join_on(skewed, lookup_df, ["key"], how, null_safe)
    assert collect_multiset(
        skew_join(skewed, lookup_df, ["key"], how, null_safe=null_safe)
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize(
    ("many", "few"),
    [("int", "long"), ("long", "int"), ("long", "double"), ("string", "long")],
)
def test_join_key_type_coercion_matches_unsalted_join(
    spark, as_if_large, skewed, many, few
):
    skewed_df = materialize(skewed.withColumn("key", col("key").cast(many)))
    lookup_df = materialize(
        spark.range(0, 9, 1, 1).select(col("id").cast(few).alias("key"))
    )
    expected = collect_multiset(join_on(skewed_df, lookup_df, ["key"], "inner"))
    assert collect_multiset(skew_join(skewed_df, lookup_df, ["key"])) == expected
    assert (
        expected
        <= collect_multiset(prune_by_bloom_filter(skewed_df, lookup_df, ["key"]))
        < collect_multiset(skewed_df)
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, skewed
):
    duplicates_df = skewed.select("key")
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS label")
    with settings(spark, MULTI_PARTITION_CONF):
        assert (
            get_max_partition_share(join_on(duplicates_df, lookup_df, ["key"], "left"))
            > 1 / 3
        )
        assert (
            get_max_partition_share(
                skew_join(duplicates_df, lookup_df, ["key"], "left")
            )
            < 1 / 7
        )


def test_running_aggregates_match_window_functions(skewed):
    df = skewed.filter("key IS NOT NULL")
    amount = col("amount")
    running_window = Window.partitionBy("key").orderBy("id")
    sparse_amount = when(amount > 90, amount)
    expected_columns = {
        "sum": F.sum(amount).over(running_window),
        "max": F.max(sparse_amount).over(running_window),
    }
    expected_columns["all"] = F.sum(amount).over(Window.partitionBy("key"))
    aggregates = {
        "sums": {"sum": amount},
        "maxima": {"max": sparse_amount},
        "totals": {"all": amount},
    }
    actual_df = with_running_aggregates(
        df, ["key"], ["id"], expr("id div 700"), **aggregates
    )
    assert collect_multiset(actual_df) == collect_multiset(
        df.withColumns(expected_columns)
    )


def test_global_ranking_across_range_blocks_matches_row_number(spark, skewed):
    order_by = [desc("amount"), "id"]
    with settings(spark, MULTI_PARTITION_CONF):
        ranked_df = with_running_aggregates_by_range(
            skewed, [], order_by, sums={"place": lit(1)}
        )
    assert collect_multiset(ranked_df) == collect_multiset(
        skewed.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


@pytest.mark.parametrize(
    ("operator", "shift"), [(with_next, lead), (with_previous, lag)]
)
def test_next_and_previous_match_lead_and_lag_across_blocks(skewed, operator, shift):
    expected_df = skewed.withColumn(
        "other", shift("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_multiset(
        operator(skewed, ["key"], ["id"], expr("id div 700"), "amount", "other")
    ) == collect_multiset(expected_df)


def test_explode_count_distributes_large_count_across_partitions(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        exploded_df = explode_count(
            spark.sql("VALUES (1, 10001L), (2, 1L) AS counts (key, n)"),
            "n",
            "number",
            chunk=100,
        )
        assert ids(exploded_df, "number") == [1, *range(1, 10_002)]
        assert get_max_partition_share(exploded_df) < 1 / 6


@pytest.mark.parametrize(
    ("null_safe", "left_over"), [(False, {(2,): 2, (None,): 1}), (True, {(2,): 2})]
)
def test_find_unmatched_rows_keeps_duplicates_and_respects_null_safe(
    spark, null_safe, left_over
):
    source_df = spark.sql("VALUES (1), (2), (2), (NULL) AS t (key)")
    target_df = spark.sql("VALUES (1), (NULL) AS t (key)")
    assert (
        collect_multiset(find_unmatched_rows(source_df, target_df, ["key"], null_safe))
        == left_over
    )


@pytest.mark.parametrize("nulls", [[], [(None,)]], ids=["without nulls", "with nulls"])
def test_range_pruning_pushes_filter_down_to_target_scan(
    spark, as_if_large, capsys, nulls
):
    days = [(datetime(2024, 1, day),) for day in range(1, 10)]
    target_df = materialize(
        spark.createDataFrame([*days, (None,)], "time timestamp_ntz")
    )
    source_df = spark.createDataFrame([*days[3:5], *nulls], target_df.schema)
    pruned_df = prune_by_range(target_df, source_df, "time", timedelta(days=1))
    assert collect_multiset(pruned_df) == Counter([*days[2:6], *nulls])
    pruned_df.explain("formatted")
    assert "GreaterThanOrEqual(time,2024-01-03" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("kind", "stray", "between", "recent"),
    [
        (
            "timestamp_ntz",
            datetime(1970, 1, 1),
            datetime(2023, 6, 1),
            datetime(2024, 1, 5),
        ),
        ("bigint", -7, 2**35, 2**40),
    ],
)
def test_range_pruning_stays_selective_with_outlier(
    spark, as_if_large, kind, stray, between, recent
):
    target_df = spark.createDataFrame(
        [(stray,), (between,), (recent,)], f"value {kind}"
    )
    source_df = spark.createDataFrame([(stray,), (recent,)], target_df.schema)
    assert ids(prune_by_range(target_df, source_df, "value"), "value") == [
        stray,
        recent,
    ]


def test_range_pruning_keeps_all_matches_for_sparse_values(spark, as_if_large):
    sparse_df = spark.range(500).selectExpr("IF(id = 0, NULL, xxhash64(id)) AS value")
    assert collect_multiset(
        prune_by_range(sparse_df, sparse_df, "value")
    ) == collect_multiset(sparse_df)


def test_assign_missing_ids_generates_unique_ids_and_raises_on_overflow(spark, skewed):
    null_ids_df = skewed.withColumn("id", lit(None).cast("bigint"))
    assigned_ids = ids(assign_missing_ids(null_ids_df, "id", above=2**40))
    assert len(set(assigned_ids)) == 12_000
    assert assigned_ids[0] > 2**40
    with pytest.raises(PySparkException, match="no 64-bit ids are left"):
        assign_missing_ids(null_ids_df, "id", above=2**63 - 2).collect()


@pytest.mark.parametrize("small_group", [1, 6, 100])
@pytest.mark.parametrize("fraction", [0, 0.5])
def test_overlapping_pairs_are_exact_for_any_group_size_threshold(
    spark, small_group, fraction
):
    rng = random.Random(3)
    groups = [
        sorted(rng.sample(range(60), size))
        for size in (60, 40, 25, 25, 12, 7, *[2, 3, 6] * 15, 1)
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    expected = {
        (*pair, n)
        for pair, n in pair_counts.items()
        if n >= max(2, sum(map(item_counts.get, pair)) * fraction / 2)
    }

    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    members_df = materialize(spark.createDataFrame(rows, "group int, item int"))
    pairs_df = overlapping_pairs(
        members_df,
        lambda a, b: greatest(lit(2), ceil((a + b) * fraction / 2)),
        2,
        small_group,
    )
    assert expected
    assert sorted(
        map(tuple, pairs_df.select("item_a", "item_b", "shared").collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("crawlers", "own_users"), [(3, [2]), (3, [2, 3, 4]), (6, [4, 5, 9])]
)
def test_crawlers_viewing_every_product_generate_no_candidate_pairs(
    spark, monkeypatch, crawlers, own_users
):
    rows = [
        (user_id, product_id)
        for product_id in range(300)
        for user_id in (
            *range(-crawlers, 0),
            *range(
                10 * product_id,
                10 * product_id + own_users[product_id % len(own_users)],
            ),
        )
    ]
    find_candidates = overlap._large_group_candidates
    candidate_dfs = []
    monkeypatch.setattr(
        overlap,
        find_candidates.__name__,
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    assert similar_products(
        spark.createDataFrame(rows, "user_id bigint, product_id bigint")
    ).isEmpty()
    assert candidate_dfs[0].isEmpty()


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_edges_df = spark.range(400).selectExpr("id AS a", "id + 1 AS b")
    hub_edges_df = spark.range(1000, 1300).selectExpr("id AS a", "1300L AS b")
    components_df = (
        connected_components(chain_edges_df.union(hub_edges_df))
        .groupBy("component")
        .agg(F.min("node"), count("*"))
    )
    assert collect_multiset(components_df.drop("component")) == {
        (401, 0): 1,
        (301, 1000): 1,
    }
