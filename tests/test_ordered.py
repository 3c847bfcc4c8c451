"""Test the skew-aware operators against the equivalent unsliced per-key computations."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import merge_moments
from fleetgauge.operators import leases, ordered, trailing
from fleetgauge.operators.components import find_component_roots
from fleetgauge.operators.rows import join_skewed, keep_first, with_first_row
from fleetgauge.operators.trailing import with_trailing_aggregate
from fleetgauge.session import overridden
from tests.build import at, values

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(scope="module")
def events():
    rng = random.Random(7)
    keys = ["hot", "hot", "a", "b", None]
    return [
        (
            rng.choice(keys),
            5 * rng.randrange(-200, 200),
            n,
            rng.choice([None, 1, 1, 2, 9]),
        )
        for n in range(900)
    ]


@pytest.fixture
def rows(spark, events):
    records = [
        (key, at(seconds), event_id, value) for key, seconds, event_id, value in events
    ]
    return spark.createDataFrame(records, "key string, ts timestamp, id int, value int")


@pytest.fixture(
    params=[(0.5, 5_000), (60, 5_000), (10**9, 5_000), (10**9, 0)],
    ids=["tiny", "some", "one", "ranges"],
)
def any_slices(spark, request, monkeypatch):
    slice_seconds, small_rows = request.param
    monkeypatch.setattr(ordered, "TIME_SLICE", timedelta(seconds=slice_seconds))
    monkeypatch.setattr(ordered, "SMALL_SLICE_ROWS", small_rows)
    with overridden(spark, NO_COALESCING):
        yield


def make_skewed_df(spark, num_rows=60_000):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    return spark.range(0, num_rows, numPartitions=8).select(
        key.alias("key"), F.timestamp_seconds("id").alias("ts"), "id"
    )


def largest_partition_fraction(df):
    sizes = values(
        df.select(F.spark_partition_id().alias("part"), "*")
        .checkpoint()
        .groupBy("part")
        .count(),
        "count",
    )
    return max(sizes) / sum(sizes)


def test_scan_matches_unsliced_window(rows, any_slices):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("ts", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        "number": (ordered.row_number(), F.row_number().over(window)),
        "total": (ordered.total(value), F.sum(value).over(window)),
        "high": (
            ordered.max_before(value * F.col("id")),
            F.max(value * F.col("id")).over(preceding),
        ),
        "low": (
            ordered.min_before(value * F.col("id")),
            F.min(value * F.col("id")).over(preceding),
        ),
        "previous": (ordered.previous(value), F.lag(value).over(window)),
        "following": (ordered.following(value), F.lead(value).over(window)),
        "more": (ordered.has_next(), F.lead(F.lit(True)).over(window)),
    }
    actual_df = ordered.scan(
        rows, ["key"], ["ts", "id"], **{name: pair[0] for name, pair in columns.items()}
    )
    expected_df = rows.withColumns({name: pair[1] for name, pair in columns.items()})
    assert values(actual_df, "id", *columns) == values(expected_df, "id", *columns)


@pytest.mark.parametrize("slice_seconds", [None, 1, 60, 10**9])
def test_runs_match_sequential_grouping_per_key(spark, rows, events, slice_seconds):
    runs_df = ordered.runs(
        rows.withColumn("low", F.col("value").eqNullSafe(1)),
        key=["key"],
        edge=["ts", "id", "low"],
        continues=lambda previous, current: previous["low"] == current["low"],
        measures={
            "length": (F.sum, F.lit(1)),
            "opening": ordered.leading(2, F.struct("ts", "id")),
        },
        slice_by=(
            F.floor(F.unix_seconds("ts") / slice_seconds) if slice_seconds else None
        ),
    )
    sorted_events = sorted(
        events, key=lambda event: (str(event[0]), event[1], event[2])
    )
    runs = (
        [event[2] for event in run]
        for _, run in itertools.groupby(sorted_events, lambda e: (e[0], e[3] == 1))
    )
    expected = sorted((run[0], run[-1], len(run), run[:2]) for run in runs)
    ids_df = runs_df.withColumns(
        {name: F.col(name)["id"] for name in ("first", "last", "opening")}
    )
    with overridden(spark, NO_COALESCING):
        assert values(ids_df, "first", "last", "length", "opening") == expected


@pytest.mark.parametrize("in_slices", [False, True])
@pytest.mark.parametrize("seconds_back", [100, 1500, 20_000])
@pytest.mark.parametrize("include_current", [False, True])
def test_trailing_moments_match_brute_force(
    spark, rows, events, monkeypatch, include_current, seconds_back, in_slices
):
    monkeypatch.setattr(trailing, "is_unbalanced", lambda *_: F.lit(in_slices))

    def compute_moments(value, over):
        aggs = (F.count(value), F.avg(value), F.var_pop(value))
        return F.struct(
            *(
                over(agg).alias(name)
                for agg, name in zip(aggs, ("n", "mean", "variance"))
            )
        )

    # Use a large offset so that a naive sum-of-squares variance would lose precision.
    offset = 1e8
    keyed_df = rows.dropna(subset="key")
    lookback = timedelta(seconds=seconds_back)
    with overridden(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "24"}):
        result_df = with_trailing_aggregate(
            keyed_df,
            ["key"],
            F.col("value") + offset,
            lookback,
            compute_moments,
            merge_moments,
            include_current,
        )
    moments_by_id = dict(values(result_df, "id", "trailing"))
    assert len(moments_by_id) == keyed_df.count()
    for key, seconds, event_id, _ in (event for event in events if event[0]):
        time_range = range(seconds - seconds_back, seconds + include_current)
        window_values = [
            value
            for other_key, ts, _, value in events
            if other_key == key and ts in time_range and value
        ]
        assert (moments_by_id[event_id] or {"n": 0})["n"] == len(window_values)
        if window_values:
            assert moments_by_id[event_id]["mean"] - offset == pytest.approx(
                statistics.mean(window_values), abs=1e-6
            )
            assert moments_by_id[event_id]["variance"] == pytest.approx(
                statistics.pvariance(window_values), abs=1e-5
            )


@pytest.mark.parametrize(
    "small_rows", [200, 5000], ids=["hot key sliced", "no key sliced"]
)
def test_scan_small_groups_matches_unsliced_window(rows, monkeypatch, small_rows):
    monkeypatch.setattr(ordered, "SMALL_SLICE_ROWS", small_rows)
    scan_columns = {
        "number": ordered.row_number(),
        "before": ordered.previous(F.col("value")),
    }
    window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.withColumns(
        {"number": F.row_number().over(window), "before": F.lag("value").over(window)}
    )
    with overridden(rows.sparkSession, NO_COALESCING):
        actual_df = ordered.scan_small_groups(rows, ["key"], ["id"], **scan_columns)
    assert values(actual_df, "id", *scan_columns) == values(
        expected_df, "id", *scan_columns
    )


def test_with_position_numbers_rows_across_partitions(spark):
    with overridden(spark, NO_COALESCING):
        numbered_df = ordered.with_position(
            spark.range(1000).repartition(5), [F.desc("id")], "position"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df, "position", "id") == [
        (1000 - n, n) for n in reversed(range(1000))
    ]


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(600), 600)
    chain = nodes[:400]
    star = nodes[400:598]
    pair = nodes[598:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(pair),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    expected = sorted(
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    )
    assert values(find_component_roots(edges_df), "node", "parent") == expected


@pytest.mark.parametrize("in_one_instant", [False, True])
def test_hot_key_is_split_across_partitions(spark, in_one_instant):
    df = (
        make_skewed_df(spark).withColumn("ts", F.lit(at(0)))
        if in_one_instant
        else make_skewed_df(spark)
    )
    with overridden(
        spark, NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert largest_partition_fraction(df.repartition("key")) > 1 / 3
        assert (
            largest_partition_fraction(
                ordered.scan(df, ["key"], ["ts"], number=ordered.row_number())
            )
            < 1 / 8
        )
        assert largest_partition_fraction(with_first_row(df, ["key"], ["id"])) < 1 / 8


def test_trailing_window_splits_subsecond_burst_across_partitions(spark):
    def compute_max(value, over):
        return over(F.max(value))

    df = make_skewed_df(spark).withColumn("ts", F.timestamp_micros("id"))
    with overridden(
        spark, NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "64"}
    ):
        max_df = with_trailing_aggregate(
            df, ["key"], F.col("id"), timedelta(hours=1), compute_max, F.array_max, True
        )
        assert largest_partition_fraction(max_df) < 1 / 8


def test_keep_first_reduces_hot_key_before_shuffle(spark, capsys):
    deduplicated_df = keep_first(make_skewed_df(spark, 30), ["key"], [F.desc("id")])
    assert values(deduplicated_df.filter("key = -1"), "id") == [27]
    deduplicated_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_join_to_aggregate_uses_aqe_skew_join(spark, capsys):
    df = make_skewed_df(spark)
    with overridden(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == df.count()
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_resolve_leases_uses_aqe_skew_join_for_repeated_acks(spark, capsys):
    df = make_skewed_df(spark).withColumns(
        {"delivery_id": F.col("key").cast("string"), "consumer_id": F.lit("c1")}
    )
    acks = df.selectExpr(
        "id AS ack_id",
        "ts AS acked_at",
        "consumer_id",
        "array(delivery_id) AS delivery_ids",
    )
    deliveries = df.filter("key >= 0 OR id = 0").selectExpr(
        *leases.LEASE_KEY, "ts AS leased_at", "ts AS lease_expires"
    )
    with overridden(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        resolved_df = leases.resolve_leases(deliveries, acks)
        assert len(resolved_df.collect()) == deliveries.count()
        resolved_df.explain()
    assert "skew=true" in capsys.readouterr().out
