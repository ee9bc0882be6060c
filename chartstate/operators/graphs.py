"""Iterative graph algorithms. Edges have the columns ``source`` and ``target``.

Intermediate state is checkpointed to the shared directory, which truncates the lineage and limits
recomputation to a few iterations if an executor is lost.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from chartstate.operators.skew import KeySalter, lookup_join, repeated_lookup_join
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize

MAX_ITERATIONS = 1_000
ITERATIONS_PER_CHECK = 6


def _run_iterations(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    for _ in range(ITERATIONS_PER_CHECK):
        state = step(state)
    return state


def iterate_until_converged(
    initial_state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Column,
    scratch: Location,
) -> DataFrame:
    """Apply ``step`` repeatedly until the aggregate ``has_converged`` is true or null."""
    state = initial_state
    for _ in range(0, MAX_ITERATIONS, ITERATIONS_PER_CHECK):
        observation = Observation()
        state = materialize(
            _run_iterations(state, step).observe(
                observation, has_converged.alias("settled")
            ),
            scratch,
        )
        if observation.get["settled"] is not False:
            return state
    raise ArithmeticError(f"The iteration did not settle within {MAX_ITERATIONS} steps")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    scratch: Location,
    damping: float = 0.85,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative error of ``tolerance``.

    A dangling node distributes its score across all nodes. That only scales every score by the
    same factor, so this solves ``x = 1 + damping * incoming(x)`` and normalises at the end. In
    that form, a small bound on the absolute change per iteration also bounds each value's
    relative error.

    The slowest-decaying error comes from short cycles and shrinks by exactly ``damping`` per
    iteration. Extrapolating from two early iterates cancels it and halves the iteration count
    (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
    """
    out_degrees = edges.groupBy("source").count()
    weighted_edges = lookup_join(edges, out_degrees, ["source"]).select(
        "source", "target", (damping / col("count")).alias("share")
    )
    # Self-loops supply the constant term and expose each node's previous value to the aggregation.
    self_loops = nodes.select("node", "node", lit(1.0)).toDF("source", "target", "base")
    graph = materialize(
        weighted_edges.unionByName(self_loops, allowMissingColumns=True), scratch
    )

    new_rank = F.sum("base") + coalesce(F.sum(col("value") * col("share")), lit(0.0))
    prev_rank = F.max(when(col("base").isNotNull(), col("value")))
    node = col("target").alias("source")
    agg_exprs = [new_rank.alias("value"), F.abs(new_rank - prev_rank).alias("change")]
    with repeated_lookup_join(graph, ["source"]) as join_ranks:

        def update_ranks(current_ranks: DataFrame) -> DataFrame:
            return join_ranks(current_ranks).groupBy(node).agg(*agg_exprs)

        initial_ranks = self_loops.select("source", col("base").alias("value"))
        early_ranks = materialize(_run_iterations(initial_ranks, update_ranks), scratch)
        joined_df = _run_iterations(early_ranks, update_ranks).join(
            early_ranks.toDF("source", "earlier", "_"), "source"
        )
        decay = damping**ITERATIONS_PER_CHECK
        rank_estimate = ((col("value") - decay * col("earlier")) / (1 - decay)).alias(
            "value"
        )
        # Errors can have either sign, so normalisation can double them.
        has_converged = F.max("change") <= tolerance / 2
        extrapolated_ranks = materialize(
            joined_df.select("source", rank_estimate), scratch
        )
        ranks = iterate_until_converged(
            extrapolated_ranks, update_ranks, has_converged, scratch
        )
    total = ranks.select(F.sum("value")).scalar()
    return ranks.select(
        col("source").alias("node"), (col("value") / total).alias("score")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``source`` with its ``degree`` and ``leader``.

    The leader is the node with the lowest hash among the source and its neighbours.
    """
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    leader = F.min(least(*hashed_endpoints))["node"]
    return edges.groupBy("source").agg(
        leader.alias("leader"), count("*").alias("degree")
    )


def connected_components(edges: DataFrame, scratch: Location) -> DataFrame:
    """Assign a ``component`` label to each ``node`` connected to another, ignoring edge direction.

    The label is one of the component's nodes. Each iteration contracts every node into the
    lowest-hash node among itself and its neighbours. That shrinks any graph, even a long chain, by
    a constant factor, so iterations get cheaper and their number is logarithmic (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    active_edges = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    contractions: list[tuple[DataFrame, KeySalter]] = []
    while True:
        active_edges = materialize(
            active_edges.filter(col("source") != col("target")).distinct(), scratch
        )
        degree_stats = Observation()
        leaders = _choose_leaders(active_edges, len(contractions)).observe(
            degree_stats, F.max("degree").alias("most"), F.sum("degree").alias("total")
        )
        leaders = materialize(leaders, scratch)
        if (degree_stats.get["most"] or 0) <= 1:
            break
        # Edges are symmetric, so the joins on source, target and leader share the same hot keys.
        salter = KeySalter.from_sizes(
            leaders, "source", "degree", degree_stats.get["total"]
        )
        leaders = leaders.drop("degree")
        contractions.append((leaders, salter))
        source_mapped_df = salter.look_up(active_edges, leaders).select(
            "target", "leader"
        )
        contracted_df = salter.look_up(
            source_mapped_df.toDF("source", "target"), leaders
        )
        active_edges = contracted_df.select(col("leader").alias("source"), "target")

    labels = leaders.select("source", col("leader").alias("component"))
    for leaders, salter in reversed(contractions):
        joined_df = salter.look_up(leaders.toDF("node", "source"), labels, "left")
        labels = joined_df.select("node", coalesce("component", "source")).toDF(
            *labels.columns
        )
    return labels.withColumnRenamed("source", "node")
