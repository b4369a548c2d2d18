"""Test the skew-resistant primitives against plain Python, using groups that span many partitions."""

from __future__ import annotations

import math
import re
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from platequant.analytics.common import filter_registered_specimens
from platequant.plans import sequences
from platequant.plans.components import connected_components
from platequant.plans.grouping import DISTRIBUTED_GROUPING, WINDOW_GROUPING
from platequant.plans.keys import KeySet
from platequant.plans.linear import solve_positive_definite
from platequant.plans.plates import Plates
from platequant.plans.quantiles import discrete_quantiles, interpolated_quantiles
from platequant.plans.workspace import cached, scratch_table, shared_folder
from tests.builders import CONTROL_WELLS, index_by, frame, make_plate, values
from tests.comparison import assert_same_rows
from tests.metering import max_shuffle_skew

_random = Random(0)
GROUPS = {
    key: [
        _random.choice([None, 0, _random.randrange(-50, 50), _random.randrange(1000)])
        for _ in range(size)
    ]
    for key, size in {"a": 3, "hot": 400, "i": 2, "warm": 150}.items()
} | {"lone": [7], "void": [None, None], "hundred": list(range(100))}


@pytest.fixture(scope="module")
def rows(cramped):
    records = [
        (key, step, value)
        for key, group in GROUPS.items()
        for step, value in enumerate(group)
    ]
    return frame(cramped, records, "key string, step bigint, value double")


def _known(group):
    return [value for value in group if value is not None]


def test_running_aggregates_span_partition_boundaries(rows):
    result_df = sequences.with_running_aggregates(
        rows,
        ["key"],
        ["step"],
        place=sequences.place(),
        before=sequences.sum_before("value"),
        total=sequences.group_total("value"),
        least=sequences.min_before("value"),
        latest=sequences.latest_before("value"),
        previous=sequences.previous_row("value"),
        following=sequences.next_row("value"),
    )
    assert {row[:2]: row[3:] for row in result_df.collect()} == {
        (key, step): (
            step + 1,
            sum(_known(group[:step])),
            sum(_known(group)) if _known(group) else None,
            min(_known(group[:step]), default=None),
            next(reversed(_known(group[:step])), None),
            (group[step - 1],) if step else None,
            (group[step + 1],) if step + 1 < len(group) else None,
        )
        for key, group in GROUPS.items()
        for step in range(len(group))
    }


@pytest.mark.parametrize("overlap", [3, 25])
def test_blocks_contain_own_rows_and_preceding_overlap(rows, overlap):
    blocks_df = sequences.overlapping_blocks(
        rows.where("key = 'hot'"), ["key"], ["step"], overlap, block_rows=10
    )
    assert values(blocks_df, "block", "step", "is_lead_in") == [
        (block, step, step < 10 * block)
        for block in range(40)
        for step in range(max(0, 10 * block - overlap), 10 * block + 10)
    ]


def test_quantiles_are_exact(rows):
    interpolated = index_by(
        interpolated_quantiles(rows, ["key"], "value", least=0, median=0.5, high=0.9),
        "key",
    )
    discrete = index_by(
        discrete_quantiles(rows, ["key"], "value", mid=0.55, top=1), "key"
    )
    non_null_groups = {
        key: sorted(_known(group)) for key, group in GROUPS.items() if _known(group)
    }
    assert interpolated.keys() == discrete.keys() == non_null_groups.keys()
    for key, group in non_null_groups.items():
        assert interpolated[key][1:] == approx(
            (len(group), *np.quantile(group, [0, 0.5, 0.9]))
        )
        assert discrete[key][2:] == (
            group[math.ceil(55 * len(group) / 100) - 1],
            group[-1],
        )


def test_distributed_grouping_matches_window_grouping(rows):
    def compute_group_stats(grouping):
        ranked_df = grouping.rank(rows, ["key"], "step", "rank")
        counted_df = grouping.attach(ranked_df, ["key", "value"], n="count(*)")
        return grouping.attach_median(counted_df, ["key"], "value", "median")

    assert_same_rows(
        compute_group_stats(DISTRIBUTED_GROUPING), compute_group_stats(WINDOW_GROUPING)
    )


def test_hot_key_is_spread_across_partitions(rows):
    hot_key_df = rows.where("key = 'hot'")
    for result_df in (
        DISTRIBUTED_GROUPING.attach(hot_key_df, ["key"], n="count(*)"),
        DISTRIBUTED_GROUPING.rank(hot_key_df, ["key"], "step", "n"),
    ):
        partition_sizes = (
            result_df.where("n > 0").groupBy(F.spark_partition_id()).count().collect()
        )
        assert max(size for _, size in partition_sizes) < 0.4 * len(GROUPS["hot"])


def test_large_and_heavily_duplicated_plates_use_distributed_grouping(cramped):
    readings = (
        make_plate(CONTROL_WELLS, "ordinary")
        + make_plate(CONTROL_WELLS * 20, "long")
        + make_plate(CONTROL_WELLS, "copied") * 20
    )
    parts = Plates.of(frame(cramped, readings)).parts
    assert [
        (values(part.select("plate_id").distinct(), "plate_id"), grouping)
        for part, grouping in parts
    ] == [
        ([("ordinary",)], WINDOW_GROUPING),
        ([("copied",), ("long",)], DISTRIBUTED_GROUPING),
    ]


@pytest.mark.parametrize(
    ("max_listed", "max_bytes", "joins"),
    [(2, 0, []), (1, 100, ["BroadcastHashJoin"]), (1, 50, ["SortMergeJoin"])],
)
def test_key_set_selects_same_rows_with_in_list_broadcast_or_shuffle_join(
    cramped, rows, capsys, max_listed, max_bytes, joins
):
    keys = KeySet(
        frame(cramped, [("a",), ("lone",)], "key string"), max_listed, max_bytes
    )
    assert (keys.keep(rows).count(), keys.drop(rows).count(), keys.is_empty) == (
        4,
        rows.count() - 4,
        False,
    )
    keys.keep(rows).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == joins


@pytest.mark.parametrize("edges_in_memory", [1, 30, 1000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, edges_in_memory):
    sizes = {"chain": 200, "star": 50, "ring": 5}
    chain, star, ring = (
        [f"{name}{i:03d}" for i in range(size)] for name, size in sizes.items()
    )
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        ("x", "x"),
    ]
    components_df = connected_components(
        frame(spark, edges * 2, "a string, b string"), edges_in_memory
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(members_df, "nodes") == [(chain,), (ring,), (star,)]


@pytest.mark.parametrize("max_unknowns_in_one_task", [0, 10])
def test_distributed_and_single_task_linear_solvers_match_numpy(
    spark, max_unknowns_in_one_task
):
    matrix = np.array([[9.0, 2, 0], [2, 5, 1], [0, 1, 3]])
    rhs = [1.0, -2.0, 4.0]
    entries = [(str(i), str(j), a, rhs[i]) for (i, j), a in np.ndenumerate(matrix) if a]
    system_df = frame(spark, entries, "i string, j string, a double, b double")
    solution_df = solve_positive_definite(system_df, max_unknowns_in_one_task)
    assert [x for _, x in values(solution_df, "i", "x")] == approx(
        np.linalg.solve(matrix, rhs)
    )


def test_size_estimates_do_not_grow_across_iterations(spark, capsys):
    df = spark.range(3)
    for _ in range(4):
        df = scratch_table(df.join(df.distinct(), "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\b", capsys.readouterr().out)


def test_nested_cache_context_unpersists_only_on_outer_exit(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert shared_folder(make_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session(None))


def test_salted_join_balances_hot_key_without_aqe_skew_handling(cramped):
    session = cramped.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    samples_df = session.range(60_000).selectExpr(
        "md5(string(id)) AS plate_id", "if(id % 3 = 0, '0', string(id)) AS sample"
    )
    specimens_df = session.range(0, 60_000, 2).selectExpr("string(id) AS sample")
    unsalted_df = samples_df.join(specimens_df, "sample", "left_semi")
    salted_df = filter_registered_specimens(samples_df, specimens_df)
    assert_same_rows(salted_df, unsalted_df.select(*salted_df.columns))
    assert max_shuffle_skew(salted_df) < 1.5 and max_shuffle_skew(unsalted_df) > 5
