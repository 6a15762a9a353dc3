"""Compare the generic operators with brute-force reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ratemart.analytics.queries import safest_paths
from ratemart.functions.sql import LINK_TOTALS_SQL
from ratemart.operators.graph import connected_components, shortest_paths
from ratemart.operators.joins import join_as_of
from ratemart.operators.ranking import sort_with_rank
from ratemart.session import session_settings
from tests.helpers import assert_same_rows, create_dataframe, run_sql, to_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_shortest_paths(edges, source):
    visited, frontier = {}, [(0, 0, None, source)]
    while frontier:
        cost, hops, predecessor, node = min(frontier)
        visited[node] = (node, cost, hops, predecessor)
        frontier += [
            (cost + weight, hops + 1, node, dst)
            for src, dst, weight in edges
            if src == node
        ]
        frontier = [candidate for candidate in frontier if candidate[-1] not in visited]
    return visited.values()


def test_ranks_are_global_across_partitions(spark):
    rng = random.Random(2)
    values = [rng.choice([None, 7, rng.randrange(200)]) for _ in range(1_000)]
    sorted_values = [None] * values.count(None) + sorted(
        (value for value in values if value is not None), reverse=True
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        ranked_df = sort_with_rank(
            create_dataframe(spark, zip(values), "v int"),
            ["v"],
            [F.desc_nulls_first("v")],
        )
        assert to_tuples(ranked_df) == [
            (sorted_values.index(value) + 1, value) for value in sorted_values
        ]


def test_as_of_join(spark):
    rng = random.Random(3)

    def generate_key_and_timestamp():
        timestamp = datetime(2024, 3, 1) + timedelta(hours=6 * rng.randrange(80))
        return rng.choice([None, 0, rng.randrange(30)]), rng.choice(
            [None, *[timestamp] * 9]
        )

    events = [(*generate_key_and_timestamp(), rng.choice("abcdef")) for _ in range(300)]
    probes = [generate_key_and_timestamp() for _ in range(600)]

    def get_value_as_of(key, timestamp):
        if key is None or timestamp is None:
            return None
        candidates = [
            (timestamp - event_time, value)
            for event_key, event_time, value in events
            if event_key == key and event_time and event_time <= timestamp
        ]
        return min(candidates)[1] if candidates else None

    schema = "k int, t timestamp_ntz"
    joined_df = join_as_of(
        create_dataframe(spark, probes, schema),
        create_dataframe(spark, events, f"{schema}, v string"),
        "k",
        "t",
        "v",
    )
    assert_same_rows(joined_df, [(*probe, get_value_as_of(*probe)) for probe in probes])


def test_connected_components_with_long_chain_star_cycle_and_self_loop(spark):
    chain, star = range(2_000), range(2_000, 3_000)
    edges = [
        *pairwise(chain),
        *((leaf, star[-1]) for leaf in star),
        (5_000, 5_001),
        (5_001, 5_000),
        (6_000, 6_000),
    ]
    labels_df = connected_components(create_dataframe(spark, edges, "src int, dst int"))
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in components) == [
        list(chain),
        list(star),
        [5_000, 5_001],
        [6_000],
    ]
    assert all(row.component in row.nodes for row in components)


def test_shortest_paths_with_ties_and_zero_cost_cycles(spark):
    rng = random.Random(4)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.choice([0, 0, 1, 2, 9]))
        for _ in range(200)
    ]
    source = edges[0][0]
    paths_df = shortest_paths(
        create_dataframe(spark, edges, "src int, dst int, cost bigint"),
        create_dataframe(spark, [(source,)], "node int"),
    )
    assert_same_rows(paths_df, reference_shortest_paths(edges, source))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_safest_paths(spark, request, tables):
    folder = request.getfixturevalue(tables)
    edges = [
        (center, destination, (2 * 10**7 * damaged + unloaded) // (2 * unloaded))
        for center, destination, damaged, unloaded in to_tuples(
            run_sql(LINK_TOTALS_SQL, folder)
        )
        if center != destination
    ]
    source_nodes = sorted(edge[0] for edge in edges)
    expected = (
        reference_shortest_paths(edges, max(source_nodes, key=source_nodes.count))
        if edges
        else []
    )
    assert_same_rows(safest_paths(spark, folder), expected)
