from itertools import pairwise
from random import Random

import numpy as np
import pytest

from keelworks.operators.components import connected_components, local_components
from tests.support import create_df, plans_of_large_data, collect_sorted_rows

EDGES = [
    *pairwise(range(300)),
    *((999, leaf) for leaf in range(300, 600)),
    *(Random(seed).sample(range(600, 900), 2) for seed in range(150)),
]


@pytest.fixture(scope="module")
def labels():
    component_ids = list(range(1000))
    for edge in EDGES:
        low, high = sorted(component_ids[node] for node in edge)
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def test_local_components_match_reference_labels(labels):
    assert local_components(1000, *np.array(EDGES).T).tolist() == labels


def test_labels_chain_star_and_random_edges_in_single_task_and_distributed_modes(
    spark, labels
):
    edges_df = create_df(spark, EDGES, "one bigint, other bigint")
    expected = sorted({(node, labels[node]) for edge in EDGES for node in edge})
    assert collect_sorted_rows(connected_components(edges_df)) == expected
    with plans_of_large_data(spark):
        assert collect_sorted_rows(connected_components(edges_df)) == expected
        assert connected_components(edges_df.filter("false")).count() == 0
