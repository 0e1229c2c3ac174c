"""PageRank over a link graph, for a fixed number of iterations or until convergence."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.random_walk import (
    Ranks,
    RandomWalk,
    non_dangling_rank,
    random_walk,
)
from millrace.plans.checkpoints import checkpoint_with_metrics
from millrace.plans.ranking import Order, number_rows

# Default iteration count and damping factor (the probability of following a link).
ITERATIONS = 10
DAMPING = 0.85

_STEPS_PER_CHECK = 3
# Below this tolerance, floating-point error alone could prevent convergence.
_MIN_TOLERANCE = 1e-9


def rank_order() -> Order:
    """Return the sort order for pages: descending rank, with ties broken by URL."""
    return [F.desc("page_rank"), "url"]


def rank_pages(ranks: DataFrame) -> DataFrame:
    """Add ``pos``, each page's row number in ``rank_order``."""
    return number_rows(ranks, rank_order())


def pagerank(
    links: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    topic: DataFrame | None = None,
) -> DataFrame:
    """Return ``url`` and ``page_rank`` after a fixed number of iterations. Ranks sum to 1.

    Dangling pages (those without out-links) redistribute all their rank by teleportation. Given
    ``topic``, a DataFrame with a ``url`` column, the walk starts on and teleports to those pages only;
    if none is in the graph, the result is empty.
    """
    with random_walk(links, damping, topic) as walk:
        ranks = walk.start()
        if not walk.landing_pages:
            return walk.by_url(ranks).limit(0)
        for _ in range(iterations):
            ranks = Ranks.saved(walk.step(ranks.rows, walk.jump(ranks)))
        return walk.by_url(ranks)


@dataclass(frozen=True)
class ConvergenceState:
    """A snapshot of the ranks and their convergence metrics.

    ``change`` is the maximum relative change of any rank since the last check, and ``error`` is an
    upper bound on the remaining relative error.
    """

    ranks: DataFrame
    iterations: int
    change: float = math.inf
    error: float = math.inf


def converged_pagerank(
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-3,
    initial_state: ConvergenceState | None = None,
    on_progress: Callable[[ConvergenceState], None] = lambda state: None,
) -> ConvergenceState:
    """Iterate until every rank is within a relative ``tolerance`` of its limit.

    ``on_progress`` is called with each intermediate state, and ``initial_state`` resumes from one. When
    the error decays by just the damping factor, the remainder is a geometric series and is removed in one
    step (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003). Extrapolation is a
    heuristic and is applied at most once; the ordinary power iterations after it always converge.
    """
    if damping >= 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"ranks only settle with a damping below 1 and a tolerance from {_MIN_TOLERANCE}"
        )
    with random_walk(links, damping) as walk:
        ranks = walk.by_id(initial_state.ranks) if initial_state else walk.start()
        if not walk.landing_pages:
            return ConvergenceState(walk.by_url(ranks), 0, change=0.0, error=0.0)
        iterations, prev_error, can_extrapolate = (
            initial_state.iterations if initial_state else 0,
            math.inf,
            True,
        )
        while True:
            new_ranks, change, error = _advance_ranks(walk, ranks)
            iterations += _STEPS_PER_CHECK
            state = ConvergenceState(walk.by_url(new_ranks), iterations, change, error)
            on_progress(state)
            if error * (1 + tolerance) <= tolerance:
                return state
            if can_extrapolate and math.isclose(
                error / prev_error, _max_decay_rate(walk), rel_tol=0.1
            ):
                new_ranks, can_extrapolate = (
                    _extrapolate_ranks(ranks, new_ranks, _max_decay_rate(walk)),
                    False,
                )
            ranks, prev_error = new_ranks, error


def _max_decay_rate(walk: RandomWalk) -> float:
    return walk.damping**_STEPS_PER_CHECK


def _advance_ranks(walk: RandomWalk, ranks: Ranks) -> tuple[Ranks, float, float]:
    """Iterate to the next check and return the ranks (previous values in ``before``), change and error bound."""
    teleport_mass = walk.jump(ranks)
    ranks_df = ranks.rows
    for _ in range(_STEPS_PER_CHECK):
        ranks_df = walk.step(ranks_df, teleport_mass)
    # Union and aggregate, because a join would square the plan's size estimate at every check.
    combined = ranks_df.unionByName(
        ranks.rows.select("id", F.col("rank").alias("before")), allowMissingColumns=True
    )
    ranks_df, metrics = checkpoint_with_metrics(
        combined.groupBy("id").agg(
            *[F.max(name).alias(name) for name in ("out_degree", "rank", "before")]
        ),
        total=F.sum("rank"),
        linking=non_dangling_rank(),
        change=F.max(F.abs(1 - F.try_divide("before", "rank"))),
        error=_error_bound(walk, teleport_mass),
    )
    total = metrics["total"]
    normalized = Ranks(
        ranks_df.withColumn("rank", F.col("rank") / total), metrics["linking"] / total
    )
    return normalized, metrics["change"], metrics["error"]


def _error_bound(walk: RandomWalk, teleport_mass: float) -> Column:
    """Return an upper bound on the relative error of any rank, given the latest rank deltas.

    A page's limit is the teleport mass propagated to it over paths of all lengths, and its error is the
    latest deltas propagated the same way. Deltas of up to c times the teleport mass thus leave a relative
    error of c. So do deltas of up to c / horizon of each rank, as longer paths together carry less than one
    page's teleport mass. Covering both cases doubles the bound, and normalising the ranks to sum to 1 can
    double it again.
    """
    horizon = (1 - math.log(teleport_mass)) / (1 - _max_decay_rate(walk))
    return 4 * F.max(
        F.abs(F.col("rank") - F.col("before"))
        / (teleport_mass + F.abs("rank") / horizon)
    )


def _extrapolate_ranks(previous: Ranks, current: Ranks, decay: float) -> Ranks:
    """Extrapolate the ranks to their limit, assuming each delta is ``decay`` times the previous one."""
    rank = (F.col("rank") - decay * F.col("before")) / (1 - decay)
    return Ranks(
        current.rows.withColumn("rank", rank),
        (current.linking - decay * previous.linking) / (1 - decay),
    )
