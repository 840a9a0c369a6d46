"""Propagate minimum values along edges until convergence, for reachability and distances."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, when

from chainsift.plans.joins import Adjacency, fits_broadcast, lookup
from chainsift.plans.lineage import (
    release_materialised,
    materialise,
    pin_measured,
    row_count,
)

_CHECKPOINT_INTERVAL = 4
# Rebuilding the adjacency is only worthwhile if at least one node is pruned per this many edges.
_EDGES_PER_PRUNED_NODE = 64


def _is_final(lower_bounds: dict[str, int]) -> Column:
    """Return whether a node has sent its messages and no future message can lower its values."""
    bound_checks = [col(name) <= bound for name, bound in lower_bounds.items()]
    return reduce(lambda left, right: left & right, bound_checks, ~col("changed"))


def _should_prune(edges: DataFrame, state: DataFrame, is_final: Column) -> bool:
    threshold = max(row_count(state) / 2, row_count(edges) / _EDGES_PER_PRUNED_NODE)
    if fits_broadcast(edges) or row_count(state) < threshold:
        return False
    return state.filter(is_final).count() >= threshold


def propagate_minimum(
    edges: DataFrame,
    start: DataFrame,
    shortcut: Callable[[DataFrame, list[DataFrame]], DataFrame] | None = None,
    **message_exprs: Column,
) -> DataFrame:
    """Reduce each node's values to the minimum propagated along any path.

    ``edges`` go from ``node`` to ``dst``. ``start`` has ``node`` and one column per entry in
    ``message_exprs``. Each expression uses columns of both to compute the value sent to ``dst``,
    which must not be less than the sender's own value. Unreached nodes are omitted. Only nodes that
    changed in the last iteration send messages. Once most nodes are final, they are pruned along
    with their incoming edges, so a few long chains do not force reprocessing of the whole graph.

    Between iterations, ``shortcut`` may lower values in the materialised state further and mark
    those nodes ``changed``. It also receives the DataFrames of pruned nodes.
    """
    # A node retains its values by messaging itself under a negative key that matches no edge. Each
    # iteration therefore reads the state once, and several can be chained into one query plan.
    node = col("node")
    is_self_message = node < 0
    mirrored_key = -1 - node
    join_keys = explode(
        when(col("changed"), array(mirrored_key, node)).otherwise(array(mirrored_key))
    )
    message_cols = [
        when(is_self_message, mirrored_key).otherwise(col("dst")).alias("node"),
        is_self_message.alias("kept"),
        *[
            when(is_self_message, col(name)).otherwise(message_exprs[name]).alias(name)
            for name in message_exprs
        ],
    ]
    min_values = [F.min(name).alias(name) for name in message_exprs]
    previous_values = [
        F.min(when(col("kept"), col(name))).alias(name) for name in message_exprs
    ]
    changed = (struct(*min_values) != struct(*previous_values)).alias("changed")

    edges = materialise(edges)
    state = start.withColumn("changed", lit(True))
    previous_states = []
    pruned = []
    lower_bounds = {
        name: F.min(when(col("changed"), col(name))) for name in message_exprs
    }
    while True:
        with Adjacency(edges, "node") as adjacency:
            should_prune = False
            while not should_prune:
                for _ in range(_CHECKPOINT_INTERVAL):
                    messages = adjacency.join(
                        state.withColumn("node", join_keys), "left"
                    ).select(*message_cols)
                    state = (
                        messages.filter(node.isNotNull())
                        .groupBy("node")
                        .agg(*min_values, changed)
                    )
                state, metrics = pin_measured(
                    state, changed=count_if("changed"), **lower_bounds
                )
                release_materialised(*previous_states)
                if not metrics.pop("changed"):
                    return reduce(DataFrame.unionByName, pruned, state).drop("changed")
                is_final = _is_final(metrics)
                if should_prune := _should_prune(edges, state, is_final):
                    pruned.append(state.filter(is_final))
                    state = materialise(state.filter(~is_final))
                previous_states = [state]
                state = shortcut(state, pruned) if shortcut else state
        edges = materialise(
            lookup(edges, pruned[-1].select(node.alias("dst")), "dst", "anti")
        )
