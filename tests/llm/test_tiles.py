"""Tests for connected components without all-pairs comparison. Nodes are 1-D points, linked within a distance of 1."""

import numpy as np
from pyspark.sql.functions import lit

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import reference_components
from txrisk.llm.tiles import find_components, link_tiles
from txrisk.schemas import DOUBLE, LONG, build_schema
from txrisk.session import create_literal_df

MEMBER_SCHEMA = build_schema(id=LONG, copies=LONG, home=LONG, place=DOUBLE)


def run_connected_components(spark, positions, block_rows):
    """Return the component assignments for a single group and the number of tile rows in each pass."""
    rows = [
        {"id": node_id, "copies": 1, "home": 0, "place": float(position)}
        for node_id, position in enumerate(positions)
    ]
    rows_per_pass = []

    def is_within_distance(left, right):
        return (
            np.abs(
                np.subtract.outer(left["place"].to_numpy(), right["place"].to_numpy())
            )
            <= 1
        )

    def count_and_link(tiles_df):
        rows_per_pass.append(tiles_df.count())
        return link_tiles(tiles_df, ["home"], is_within_distance)

    return (
        dict(
            collect_sorted_rows(
                find_components(
                    create_literal_df(spark, rows, MEMBER_SCHEMA),
                    ["home"],
                    lit(1 / block_rows),
                    count_and_link,
                )
            )
        ),
        rows_per_pass,
    )


def test_near_duplicate_group_uses_three_tiles_per_node(spark):
    components, rows_per_pass = run_connected_components(
        spark, np.linspace(0, 1, 2_000), block_rows=50
    )
    assert components == dict.fromkeys(range(2_000), 0)
    assert rows_per_pass == [3 * 2_000]


def test_connects_single_edge_nodes_without_recomparing_other_nodes(spark):
    positions = [*np.linspace(0, 0.5, 1_996), 1.5, -1.0, 7.0, 7.5]
    components, rows_per_pass = run_connected_components(
        spark, positions, block_rows=50
    )
    assert components == dict.fromkeys(range(1_998), 0) | {1_998: 1_998, 1_999: 1_998}
    assert len(rows_per_pass) == 2 and rows_per_pass[1] < 1.1 * len(positions)


def test_sparse_graph_components_match_reference(spark):
    positions = np.random.default_rng(0).uniform(0, 150, 200)
    edges = np.argwhere(
        np.triu(np.abs(np.subtract.outer(positions, positions)) <= 1, 1)
    ).tolist()
    expected = {
        node_id: component_id
        for node_id, (count, component_id) in reference_components(
            range(len(positions)), edges
        ).items()
        if count
    }
    assert run_connected_components(spark, positions, block_rows=20)[0] == expected
