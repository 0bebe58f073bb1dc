"""Weighted PageRank over a network of teams.

The edge between two members is weighted by their number of shared works. Given the weight matrix W and
the diagonal degree matrix D, the scores are proportional to D*x, where (D - damping*W)*x = 1. The graph is
undirected, so the system is symmetric and the conjugate gradient method solves it in about a quarter of
the passes that power iteration needs. This is the Chronopoulos and Gear (1989) variant, which takes one
pass per iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when, zeroifnull

from tarnhouse.graph.teams import Network
from tarnhouse.operators.relational import union_batches
from tarnhouse.runtime.scratch import materialize_with_metrics, release

# Per-member solver state: weighted degree, estimate, residual, search direction, and matrix times direction.
_STATE_COLUMNS = ("degree", "x", "residual", "direction", "effect")


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.0004
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``member``. Scores sum to 1; isolated members teleport uniformly.

    The inverse of the system matrix is non-negative, so once every residual is within ``tolerance``, the
    relative error is at most ``tolerance`` for unnormalized scores and about twice that for final scores.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank needs a damping from 0 to below 1, and a positive tolerance."
        )
    degree, x, residual, direction, effect = map(col, _STATE_COLUMNS)
    preconditioned = residual / degree
    product = col("product")
    metric_exprs = {
        "norm": F.sum(residual * preconditioned),
        "curvature": F.sum(product * preconditioned),
        "worst": zeroifnull(F.max(F.abs(residual))),
        "total": F.sum(degree * x),
    }

    state = _initial_state(network, damping)
    prev_norm = float("inf")
    alpha = 1.0
    prev_state = state
    while True:
        state, metrics = materialize_with_metrics(
            _with_matvec_product(state, network, damping), "pagerank", **metric_exprs
        )
        release(prev_state)
        prev_state = state
        if metrics["worst"] <= tolerance:
            return state.select(
                "member", (degree * x / lit(metrics["total"])).alias("score")
            )

        beta = metrics["norm"] / prev_norm
        prev_norm = metrics["norm"]
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        state = state.withColumns(
            {
                "direction": preconditioned + beta * direction,
                "effect": product + beta * effect,
            }
        )
        state = state.withColumns(
            {"x": x + alpha * direction, "residual": residual - alpha * effect}
        )


def _initial_state(network: Network, damping: float) -> DataFrame:
    """Initialize scores in proportion to weighted degree, the stationary distribution without teleportation."""
    members = network.seats.groupBy("member").agg(
        F.sum(col("works") * (col("size") - 1)).alias("ties")
    )
    degree = when(col("ties") > 0, col("ties"))
    members, averages = materialize_with_metrics(members, "ties", ties=avg(degree))
    relative_degree = degree / lit(averages["ties"])
    # Isolated members get degree 1 and unnormalized score 1, the amount every member gets from teleportation.
    return members.withColumns(
        {
            "degree": coalesce(degree, lit(1.0)),
            "x": coalesce(relative_degree / degree / (1 - damping), lit(1.0)),
            "residual": zeroifnull(1 - relative_degree),
            "direction": lit(0.0),
            "effect": lit(0.0),
        }
    )


def _with_matvec_product(
    state: DataFrame, network: Network, damping: float
) -> DataFrame:
    """Add a ``product`` column: the system matrix times the preconditioned residual.

    Each member receives the team total minus its own contribution, which avoids generating pairs. A team
    is the byline of a single work, which bounds the size of each window partition.
    """
    memberships = network.seats_of(
        state.select("member", (col("residual") / col("degree")).alias("sent"))
    )
    incoming = col("works") * (
        F.sum("sent").over(Window.partitionBy("team")) - col("sent")
    )
    combined = union_batches(
        state.select("member", *_STATE_COLUMNS),
        memberships.select("member", incoming.alias("received")),
    )
    return combined.groupBy("member").agg(
        *(F.max(column).alias(column) for column in _STATE_COLUMNS),
        (F.max("residual") - damping * F.sum("received")).alias("product"),
    )
