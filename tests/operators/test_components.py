import random

import pytest

from plumbledger.operators.components import connected_components
from plumbledger.operators.frames import summary_table
from tests.support import models


def make_graph_edges() -> list[tuple[int, int]]:
    rng = random.Random(5)
    chain = [(node + 1, node) for node in range(400)]
    star = [(1000, node) for node in range(700, 1300) if node != 1000]
    random_edges = [
        (rng.randint(-400, -1), rng.randint(-800, -401)) for _ in range(300)
    ]
    return (
        chain
        + star
        + random_edges
        + chain[:20]
        + [(2000, 2001), (2001, 2002), (2002, 2000)]
    )


@pytest.mark.parametrize("links_per_task", [100_000, 100])
def test_chain_star_and_cycle_graphs(spark, links_per_task):
    edges = make_graph_edges()
    edges_df = summary_table(spark, [*edges, (5000, 5000)], "x bigint, y bigint")
    actual = connected_components(edges_df, links_per_task).collect()
    expected = models.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(actual) == len(expected) and dict(actual) == expected


@pytest.mark.parametrize("links_per_task", [100, 2])
def test_string_nodes_are_ordered_by_code_point(spark, links_per_task):
    edges_df = summary_table(
        spark,
        [("😀", "～"), ("나", "z"), ("z", "가"), ("9", "가")],
        "x string, y string",
    )
    actual = dict(connected_components(edges_df, links_per_task).collect())
    assert actual == {"😀": "～", "～": "～", "나": "9", "z": "9", "가": "9", "9": "9"}


def test_empty_graph(spark):
    assert connected_components(
        summary_table(spark, [], "x bigint, y bigint")
    ).isEmpty()
