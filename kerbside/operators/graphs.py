"""Graph algorithms as joins and aggregates on a table of edges.

Intermediate results go to shared scratch tables, so plans stay short and a lost executor costs at
most the pass that was running.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from kerbside.sources.storage import materialize

_STEPS_PER_PASS = 8
_MAX_PASSES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph, given as two columns of node ids, by component.

    Returns ``node`` and ``component``, the id of one of its members. Nodes whose only edge leads
    to themselves are left out.

    In each pass every node joins the neighbour, or itself, with the lowest hash, and the graph is
    contracted accordingly. That removes a constant share of the nodes, so even a long chain takes
    a logarithmic number of passes (Bögeholz, Brand and Todor: In-database connected component
    analysis, 2020).
    """
    contractions = []
    edges = _normalize_edges(edges.toDF("a", "b"))
    for seed in itertools.count():
        leaders = materialize(_choose_representatives(edges, seed))
        contractions.append(leaders)
        edges = _normalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for leaders in reversed(contractions):
        labels = _relabel(leaders, "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    proper = edges.filter(col("a") != col("b"))
    return materialize(
        proper.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    lower_end = least(
        *(
            struct(xxhash64(lit(seed), end).alias("draw"), col(end).alias("id"))
            for end in "ab"
        )
    )
    offers = edges.select(
        explode(array("a", "b")).alias("node"), lower_end.alias("offer")
    )
    return offers.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _relabel(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = rows.join(
        leaders.toDF("_node", "_leader"), col(column) == col("_node"), "left"
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop(
        "_node", "_leader"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """The long-run distribution of a random walk on edges given as (source, target, weight).

    With probability ``damping`` the walk follows an edge, chosen by weight. Otherwise, and where no
    edge leaves, it jumps to any node. Returns ``node``, ``outflow`` (the weight leaving it) and
    ``score``; the passes end when they move the scores by less than ``tolerance`` in total.
    """
    edges = materialize(edges.toDF("node", "target", "weight"))
    ends = edges.select("node", "weight").union(edges.select("target", lit(0)))
    nodes = materialize(ends.groupBy("node").agg(F.sum("weight").alias("outflow")))
    followed = edges.join(nodes, "node").select(
        "node", "target", (damping * col("weight") / col("outflow")).alias("chance")
    )
    # A loop without weight keeps each node in the table, also if no edge leads to it.
    moves = materialize(followed.union(nodes.select("node", "node", lit(0.0))))

    scores = nodes.withColumns({"score": lit(1.0), "before": lit(0.0)})
    jumping = col("score") * when(col("outflow") > 0, 1 - damping).otherwise(1)
    for _ in range(_MAX_PASSES):
        total, jumped_in, change = scores.agg(
            F.sum("score"), avg(jumping), F.sum(F.abs(col("score") - col("before")))
        ).first()
        if total is None or change < tolerance * total:
            return scores.select(
                "node", "outflow", (col("score") / lit(total)).alias("score")
            )
        # The mass that jumps is held fixed within a pass, which spares an action per step and
        # leaves the fixed point as it is, up to its scale.
        walked = scores.select("node", "score")
        for _ in range(_STEPS_PER_PASS):
            arrivals = moves.join(walked, "node").groupBy(col("target").alias("node"))
            walked = arrivals.agg(
                (jumped_in + F.sum(col("chance") * col("score"))).alias("score")
            )
        scores = materialize(
            scores.select("node", "outflow", col("score").alias("before")).join(
                walked, "node"
            )
        )
    raise RuntimeError(
        f"the scores did not settle within {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )
