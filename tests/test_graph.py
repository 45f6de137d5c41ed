"""Tests for code replacement chains and connected components against a breadth-first search reference."""

import random

import pytest

from streetbook.filesystem import FileSystem
from streetbook.operators import graph
from streetbook.schema import REPLACEMENTS
from tests import brute_force
from tests.helpers import assert_same_rows
from tests.made_up import make_dataframe


def _generate_random_graphs():
    """Return the edges of one sparse graph and hundreds of small disjoint graphs of varying density."""
    rng = random.Random(2)
    edges = {(rng.randrange(120), rng.randrange(120)) for _ in range(150)}
    for offset in range(1000, 5000, 10):
        edges |= {
            (offset + rng.randrange(10), offset + rng.randrange(10))
            for _ in range(rng.randrange(20))
        }
    return edges


GRAPHS = {
    "empty": [],
    "self pairs": [(1, 1), (2, 2), (2, 3)],
    "long chain": [(n, n + 1) for n in range(1500)],
    "rings with tails and exits": [(n, (n + 1) % 16) for n in range(16)]
    + [
        (20, 0),
        (21, 20),
        (30, 31),
        (31, 32),
        (32, 30),
        (32, 33),
        (40, 0),
        (40, 41),
        (50, 0),
        (50, 5),
    ],
    "diamonds": [
        edge
        for n in range(0, 180, 3)
        for edge in [(n, n + 1), (n, n + 2), (n + 1, n + 3), (n + 2, n + 3)]
    ],
    **{
        f"chain of {size}": [(n, n + 1) for n in range(size)] + [(-1, -2), (-2, -1)]
        for size in (3, 4, 16)
    },
    "hubs": [(n, 0) for n in range(1, 500)]
    + [(0, 1000)]
    + [(1000, n) for n in range(1001, 1500)],
    "random": _generate_random_graphs(),
}


@pytest.fixture
def passes(monkeypatch):
    """Record calls to ``materialize_measured`` to count passes over the graph."""
    calls = []
    original_materialize = graph.materialize_measured

    def spy_materialize(df, **aggregates):
        calls.append(aggregates)
        return original_materialize(df, **aggregates)

    monkeypatch.setattr(graph, "materialize_measured", spy_materialize)
    return calls


@pytest.mark.parametrize("shape", GRAPHS)
@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (graph.follow_chains, brute_force.chains),
        (graph.connected_groups, brute_force.groups),
    ],
)
def test_graph_operator_matches_reference_in_bounded_passes(
    spark, passes, shape, operator, expected
):
    edges = [(str(src), str(dst)) for src, dst in GRAPHS[shape]]
    assert_same_rows(
        operator(make_dataframe(spark, REPLACEMENTS.ddl, edges)), expected(edges)
    )
    assert len(passes) <= 20


def test_branching_chains_have_bounded_write_amplification_and_delete_journal(
    spark, monkeypatch
):
    writes, original_write = [], graph.write_measured

    def spy_write(df, path, mode):
        metrics = original_write(df, path, mode)
        writes.append((path, metrics["rows"]))
        return metrics

    monkeypatch.setattr(graph, "write_measured", spy_write)
    edges = [(str(n), str(n + step)) for n in range(16) for step in (1, 2)]
    assert_same_rows(
        graph.follow_chains(make_dataframe(spark, REPLACEMENTS.ddl, edges)),
        brute_force.chains(edges),
    )
    assert len(writes) > 4 and sum(row_count for _, row_count in writes) <= 2 * 16
    assert not any(FileSystem(spark, path).exists(path) for path, _ in writes)
