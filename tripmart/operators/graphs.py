"""Graph algorithms as repeated joins over edges with ``source``, ``target`` and ``weight``.

Weights are positive integers. Each pass is written to the shared folder, which keeps plans short
and lets a lost executor's work be redone from the last pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.ranking import first_per_group
from tripmart.runtime import materialize

_STEPS_PER_PASS = 9


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Each ``node``'s long-run ``score`` in a walk along weighted edges with random jumps.

    The walk follows an edge with probability ``damping``; otherwise, and from a node without
    edges, it jumps to any node. Jumps pass through an extra hub node, so that a step is one join
    and needs no total. Steps end when one moves the scores by less than ``tolerance`` in all.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    nodes = materialize(degrees(edges))
    size, total = aggregate(nodes, size="count(*)", total="sum(inward)").first()
    if not size:
        return nodes.selectExpr("node", "0D AS score")

    follow = edges.join(nodes, edges.source == nodes.node).selectExpr(
        "STRING(source) AS node",
        "STRING(target) AS next",
        f"{damping}D * weight / outward chance",
    )
    # The hub keeps half of what it holds, or the walk could swing between it and the nodes.
    jump = nodes.selectExpr(f"""stack(3,
            STRING(node), 'hub', IF(outward = 0, 1D, {1 - damping}D),
            'hub', STRING(node), 0.5D / {size},
            'hub', 'hub', 0.5D / {size}
        )""")
    moves = materialize(follow.union(jump))
    # Where traffic is balanced, scores are close to the nodes' shares of it; start from there.
    guess = f"({damping}D * inward / {total} + {1 - damping}D / {size}) / {3 - 2 * damping}D"
    in_hub = (2 - 2 * damping) / (3 - 2 * damping)
    scores = nodes.selectExpr(
        f"stack(2, STRING(node), {guess}, 'hub', {in_hub / size}D) AS (node, score)"
    )
    while True:
        scores = materialize(_propagate_scores(scores, moves, _STEPS_PER_PASS))
        both = scores.selectExpr("node", "score AS before", "0D AS after").union(
            _propagate_scores(scores, moves, 1).selectExpr("node", "0D", "score")
        )
        step = aggregate(both.groupBy("node"), before="sum(before)", after="sum(after)")
        moved, in_hub = aggregate(
            step,
            moved="sum(abs(after - before))",
            in_hub="sum(IF(node = 'hub', before, 0))",
        ).first()
        if moved < tolerance:
            break
    node_type = dict(nodes.dtypes)["node"]
    return scores.filter("node <> 'hub'").selectExpr(
        f"try_cast(node AS {node_type}) AS node", f"score / {1 - in_hub}D AS score"
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Each ``node`` with the summed weight of its ``outward`` and of its ``inward`` edges."""
    ends = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outward, inward)"
    )
    return aggregate(ends.groupBy("node"), outward="sum(outward)", inward="sum(inward)")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """The least ``weight`` from each ``source`` to each other ``target`` that it can reach.

    ``hops`` is the fewest edges of such a path. Each pass extends by one edge only the paths
    that the pass before improved, until none is.
    """
    # One integer orders paths by weight and then by hops, which keeps the aggregate hashable.
    base = edges.count() + 2
    steps = edges.selectExpr("source AS via", "target", f"weight * {base} + 1 AS step")
    paths = steps.selectExpr("via AS source", "target", "step AS cost")
    hops = 1
    while not (improved := paths.filter(f"cost % {base} = {hops}")).isEmpty():
        longer = (
            improved.withColumnRenamed("target", "via")
            .repartition(edges.sparkSession.sparkContext.defaultParallelism, "source")
            .join(steps, "via")
            .filter("source <> target")
            .selectExpr("source", "target", "cost + step AS cost")
        )
        best = aggregate(
            paths.union(longer).groupBy("source", "target"), cost="min(cost)"
        )
        paths = materialize(best)
        hops += 1
    return paths.selectExpr(
        "source", "target", f"cost div {base} AS weight", f"INT(cost % {base}) AS hops"
    )


def detect_communities(
    edges: DataFrame, start: DataFrame, min_gain: float = 9e-4
) -> DataFrame:
    """Improve a grouping until no move of a node and no merger adds ``min_gain`` to modularity.

    ``edges`` lists each undirected edge in both directions, without loops. ``start`` gives a
    ``label`` per ``node``; nodes without one start together. The result has each ``node``, its
    ``degree`` and, as ``community``, the lowest node of its group. Its modularity is neither
    below that of the start nor below 0.
    """
    nodes = degrees(edges).selectExpr("node", "outward AS degree")
    members = materialize(
        _relabel_communities(nodes.join(start, "node", "left"), "label")
    )
    total = aggregate(members, total="DOUBLE(sum(degree))").first().total
    while total:
        moves = _flag_safe_moves(
            _find_best_moves(edges, members, total), total, min_gain
        )
        moved = aggregate(
            _build_move_blocks(members)
            .join(moves, ["is_merger", "block"], "left")
            .groupBy("node", "degree"),
            label="coalesce(max(to) FILTER (WHERE is_safe), max(home))",
            best_gain="max(gain)",
        )
        improved = materialize(_relabel_communities(moved, "label"))
        if improved.filter(f"best_gain > {min_gain}D").isEmpty():
            break
        members = improved
    if total and _modularity(edges, members, total) < 0:
        members = _relabel_communities(with_sql_columns(members, label="0"), "label")
    return members.select("node", "community", "degree")


def _propagate_scores(scores: DataFrame, moves: DataFrame, steps: int) -> DataFrame:
    """The scores some steps later. As one statement, the chain is analysed only once."""
    statement = "{scores}"
    for _ in range(steps):
        statement = f"""(
            SELECT next AS node, sum(chance * score) AS score
            FROM {{moves}} JOIN {statement} AS now USING (node)
            GROUP BY next
        )"""
    return scores.sparkSession.sql(statement, scores=scores, moves=moves)


def _relabel_communities(nodes: DataFrame, label: str) -> DataFrame:
    """Name each group after its lowest node, and add its ``volume``, the sum of its degrees."""
    group = f"(PARTITION BY {label})"
    return with_sql_columns(
        nodes, community=f"min(node) OVER {group}", volume=f"sum(degree) OVER {group}"
    )


def _build_move_blocks(members: DataFrame) -> DataFrame:
    """The two ways in which a node can move: alone, or in a merger with its whole group."""
    return members.selectExpr(
        "node",
        "degree",
        "community AS home",
        "volume AS home_volume",
        "stack(2, false, node, degree, true, community, volume) AS (is_merger, block, size)",
    )


def _find_best_moves(edges: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """For each block, the neighbouring group ``to`` that it gains most by joining."""
    neighbours = members.selectExpr(
        "node AS target", "community AS to", "volume AS to_volume"
    )
    ties = aggregate(
        edges.join(neighbours, "target")
        .join(_build_move_blocks(members).withColumnRenamed("node", "source"), "source")
        .groupBy(
            "is_merger", "block", "size", "home", "home_volume", "to", "to_volume"
        ),
        weight="sum(weight)",
    )
    lost = "sum(IF(to = home AND NOT is_merger, weight, 0)) OVER (PARTITION BY is_merger, block)"
    expected = f"size / {total}D * (to_volume - home_volume + size)"
    gains = with_sql_columns(
        ties, gain=f"2 * (weight - {lost} - {expected}) / {total}D"
    )
    worthwhile = gains.filter("to <> home AND gain > 0")
    return first_per_group(worthwhile, ["is_merger", "block"], "gain DESC, to")


def _flag_safe_moves(moves: DataFrame, total: float, min_gain: float) -> DataFrame:
    """Mark as ``is_safe`` moves that are sure to raise modularity when made together.

    In one pass a group only takes, gives or dissolves, whichever its best move has it do. Moves
    can then hurt each other only by crowding into or out of the same group, and one is safe if
    its gain outweighs that cost from all better moves. The best move is always safe.
    """
    parts = moves.selectExpr(
        "*",
        "stack(2, to, 'takes', home, IF(is_merger, 'dissolves', 'gives')) AS (party, role)",
    )
    # Mergers cannot be undone, so they yield to single moves, unless those gain next to nothing.
    best_first = f"ORDER BY gain <= {min_gain}D, is_merger, gain DESC, block"
    judged = with_sql_columns(
        parts,
        fits=f"role = first(role) OVER (PARTITION BY party {best_first})",
        ahead=f"sum(size) OVER (PARTITION BY party, role {best_first}) - size",
    )
    return aggregate(
        judged.groupBy("is_merger", "block", "to"),
        gain="max(gain)",
        is_safe=f"bool_and(fits) AND max(gain) > 2 * sum(size / {total}D * ahead) / {total}D",
    )


def _modularity(edges: DataFrame, members: DataFrame, total: float) -> float:
    ends = edges.join(members.withColumnRenamed("node", "source"), "source").join(
        members.selectExpr("node AS target", "community AS other"), "target"
    )
    score = f"sum(weight * (INT(community = other) - volume / {total}D)) / {total}D"
    return aggregate(ends, score=score).first().score
