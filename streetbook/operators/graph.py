"""Chain resolution and connected components over pairs of codes, implemented with joins and aggregations.

Both algorithms shorten paths geometrically, so a chain of a million codes takes only a few more iterations than one
of a thousand. Each iteration is written to shared storage, which truncates the lineage and survives executor loss.
Adjacency lists are never collected, so even a code that replaced a third of all others is just a skewed join key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from streetbook.operators.relational import aggregate, semi_join, lookup, union_all
from streetbook.runtime import (
    materialize,
    materialize_measured,
    passing_dir,
    write_measured,
)

# Factor by which a pointer's reach grows in each pointer-jumping iteration.
_STRIDE = 4


def follow_chains(pairs: DataFrame) -> DataFrame:
    """Follow distinct ``(old_code, new_code)`` pairs to their terminal codes, which have no replacement.

    Returns ``old_code, final_code, hops, outcome`` for the nearest terminal, breaking ties by lowest code. The outcome
    is ``resolved`` for one reachable terminal, ``split`` for several, or ``cycle`` for none. Self-loops are ignored.
    """
    edges = pairs.filter("old_code != new_code").selectExpr(
        "old_code AS code", "new_code AS target", "1L AS hops"
    )
    non_terminals = edges.selectExpr("code AS target", "false AS at_end").distinct()
    links = materialize(
        lookup(edges, non_terminals, ["target"]).fillna(True, ["at_end"])
    )
    outcome_expr = "CASE WHEN several THEN 'split' WHEN NOT several THEN 'resolved' ELSE 'cycle' END"
    return (
        links.selectExpr("code")
        .distinct()
        .join(_find_nearest_terminals(links), "code", "left")
        .selectExpr(
            "code AS old_code",
            "final_code",
            "int(hops) AS hops",
            f"{outcome_expr} AS outcome",
        )
    )


def _find_nearest_terminals(links: DataFrame) -> DataFrame:
    """Map ``code, target, hops, at_end`` links to ``code, final_code, hops, several`` for codes that reach a terminal.

    Codes with out-degree 1 are contracted, leaving a smaller graph of branching nodes. Paths that diverge and rejoin
    become a single link in that graph, so contraction recurses while it removes enough nodes to be worthwhile.
    """
    out_degrees = aggregate(
        links, ["code"], ways="count(*)", link="min(struct(target, hops, at_end))"
    )
    nodes, metrics = materialize_measured(
        out_degrees.selectExpr("code", "ways", "link.*"), single="count_if(ways = 1)"
    )
    if metrics["single"] * 4 <= metrics["rows"]:
        return _relax_until_converged(links)
    shortcuts = _compress_paths(nodes.filter("ways = 1").drop("ways"))
    if metrics["single"] == metrics["rows"]:
        return _get_direct_terminals(shortcuts)
    branch_links = _advance_links(
        semi_join(links, nodes.filter("ways > 1"), ["code"]), shortcuts
    ).filter("target != code")
    branch_terminals = _find_nearest_terminals(
        materialize(
            aggregate(branch_links, ["code", "target", "at_end"], hops="min(hops)")
        )
    )
    return materialize(
        union_all(
            [
                branch_terminals,
                _get_direct_terminals(shortcuts),
                _propagate_terminals(shortcuts, branch_terminals),
            ]
        )
    )


def _advance_links(links: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each link along its target's pointer, if there is one, summing their distance columns."""
    distance_columns = [
        column for column in links.columns if column not in ("code", "target", "at_end")
    ]
    return lookup(
        links, pointers.selectExpr("code AS target", "struct(*) AS beyond"), ["target"]
    ).selectExpr(
        "code",
        "IF(beyond IS NULL, target, beyond.target) AS target",
        "coalesce(beyond.at_end, at_end) AS at_end",
        *(
            f"{column} + coalesce(beyond.{column}, 0) AS {column}"
            for column in distance_columns
        ),
    )


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Point each code at the first terminal or branching node on its only path, or at null if the path cycles.

    Uses pointer jumping. A pointer has converged if it crossed fewer than ``max_hops`` links. An unconverged pointer
    on an acyclic path has a successor at every shorter distance from its destination. So if no pointer crossed
    exactly ``max_hops - 1`` links, the remaining ones lead into cycles and will never converge.
    """
    pointers = pointers.selectExpr("*", "1L AS crossed")
    max_hops = 1
    while True:
        advanced, max_hops = pointers, max_hops * _STRIDE
        for _ in range(_STRIDE - 1):
            advanced = _advance_links(advanced, pointers)
        pointers, metrics = materialize_measured(
            advanced,
            go_on=f"any(crossed = {max_hops}) AND any(crossed = {max_hops - 1})",
        )
        if not metrics["go_on"]:
            return pointers.selectExpr(
                "code",
                f"IF(crossed < {max_hops}, target, NULL) AS target",
                "hops",
                "at_end",
            )


def _get_direct_terminals(links: DataFrame) -> DataFrame:
    return links.filter("at_end").selectExpr(
        "code", "target AS final_code", "hops", "false AS several"
    )


def _propagate_terminals(links: DataFrame, terminals: DataFrame) -> DataFrame:
    target_terminals = terminals.selectExpr(
        "code AS target", "final_code", "hops AS further", "several"
    )
    joined = lookup(links.filter("NOT at_end"), target_terminals, ["target"], "inner")
    return joined.selectExpr("code", "final_code", "hops + further AS hops", "several")


def _relax_until_converged(links: DataFrame) -> DataFrame:
    """Propagate terminals backwards until convergence. Each iteration appends only its changes to a journal."""
    spark = links.sparkSession
    with passing_dir(spark, "journal") as path:
        candidates = _get_direct_terminals(links).selectExpr(
            "*", "int(NULL) AS pass_no"
        )
        for iteration in count():
            changed = _get_improved_terminals(candidates).selectExpr(
                "*", f"{iteration} AS pass_no"
            )
            rows_written = write_measured(changed, path, "append")["rows"]
            journal = spark.read.schema(changed.schema).parquet(path)
            if not rows_written:
                latest = aggregate(
                    journal,
                    ["code"],
                    state="max_by(struct(hops, final_code, several), pass_no)",
                )
                return materialize(latest.selectExpr("code", "state.*"))
            updates = _propagate_terminals(
                links, journal.filter(f"pass_no = {iteration}")
            )
            candidates = union_all([updates, semi_join(journal, updates, ["code"])])


def _get_improved_terminals(candidates: DataFrame) -> DataFrame:
    """Merge each code's candidates, keeping results that differ from its previous state (highest ``pass_no``)."""
    merged = aggregate(
        candidates,
        ["code"],
        best="min(struct(hops, final_code))",
        several="any(several) OR min(final_code) != max(final_code)",
        earlier="max_by(struct(hops, final_code, several), pass_no)",
    )
    changed = merged.filter(
        "NOT earlier <=> struct(best.hops, best.final_code, several)"
    )
    return changed.selectExpr("code", "best.*", "several")


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Return the connected components of ``(old_code, new_code)`` pairs as ``code, group_code, group_size``.

    Each iteration ranks the codes by a newly seeded hash and merges every code into its best-ranked neighbour. This
    shrinks any graph by a constant factor (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = pairs.selectExpr("old_code AS a", "new_code AS b")
    contractions: list[DataFrame] = []
    while True:
        edges, metrics = materialize_measured(edges, open="count_if(a != b)")
        if contractions and not metrics["open"]:
            break
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                leaders.selectExpr(f"code AS {endpoint}", f"leader AS new_{endpoint}"),
                [endpoint],
            )
        contracted = edges.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = contracted.distinct()

    labels = contractions.pop()
    for leaders in reversed(contractions):
        labels = _follow_leaders(leaders, labels)
    labels = materialize(labels)
    components = aggregate(
        labels, ["leader"], group_code="min(code)", group_size="count(*)"
    )
    return lookup(labels, components, ["leader"]).drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    best_endpoint_expr = f"least(struct(xxhash64({seed}, a) AS rank, a AS code), struct(xxhash64({seed}, b) AS rank, b AS code))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS code", f"{best_endpoint_expr} AS offer"
    )
    best_neighbours = aggregate(candidates, ["code"], leader="min(offer).code")
    return _follow_leaders(
        _follow_leaders(best_neighbours, best_neighbours), best_neighbours
    )


def _follow_leaders(members: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = lookup(
        members,
        leaders.selectExpr("code AS leader", "leader AS next_leader"),
        ["leader"],
    )
    return joined.selectExpr("code", "coalesce(next_leader, leader) AS leader")
