"""Personalised PageRank over a table of weighted edges, using only DataFrame operations."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.llm.frames import broadcast_if_small, estimate_num_partitions
from heliotally.sources.scratch import ScratchDir, cached, materialize

_NODE_KEYS = ["graph", "node"]
_SALTED_NODE_KEYS = [*_NODE_KEYS, "lane"]
_EDGES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class PageRankConfig:
    """Random walk settings: follow an edge with probability ``damping``, else restart at a seed."""

    damping: float = 0.85
    # Converged once the residual mass falls below this fraction of the total seed weight.
    tolerance: float = 1e-4
    # Nodes with more edges than this are salted across tasks. This does not affect results.
    lane_edges: int = 100_000

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0 and self.lane_edges > 0):
            raise ValueError(
                "damping must be below 1, and tolerance and lane_edges above 0"
            )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, walk: PageRankConfig = PageRankConfig()
) -> DataFrame:
    """Compute the ``score`` of each ``node`` reachable from the seeds, for every ``graph`` at once.

    Edges are (graph, node, target, weight) and seeds (graph, node, weight), with positive weights.
    The scores of a graph sum to its total seed weight. At a dangling node, the walk restarts from
    the seeds.

    The edges are partitioned once and never reshuffled. Each iteration joins them with only the
    previous iteration's residual mass and pre-aggregates contributions before the shuffle, so a
    node with a very high in-degree costs one row per task.
    """
    with ScratchDir(edges.sparkSession) as scratch, _prepare_propagation(
        edges, walk, scratch
    ) as propagate:
        residuals = [
            scratch.table(
                seeds.select(*_NODE_KEYS, F.col("weight").cast("double").alias("mass"))
            )
        ]
        seed_mass = residual_mass = total_mass = _mass_by_graph(residuals[0])
        while any(
            mass > walk.tolerance * seed_mass[graph]
            for graph, mass in residual_mass.items()
        ):
            residuals.append(scratch.table(propagate(residuals[-1])))
            residual_mass = _mass_by_graph(residuals[-1])
            total_mass = {
                graph: mass + residual_mass.get(graph, 0)
                for graph, mass in total_mass.items()
            }

        scale_factors = (
            F.when(F.col("graph") == name, seed_mass[name] / total_mass[name])
            for name in seed_mass
        )
        score = (F.sum("mass") * F.coalesce(*scale_factors, F.lit(1.0))).alias("score")
        return materialize(
            reduce(DataFrame.union, residuals).groupBy(*_NODE_KEYS).agg(score)
        )


@contextmanager
def _prepare_propagation(
    edges: DataFrame, walk: PageRankConfig, scratch: ScratchDir
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the partitioned, sorted edges and yield a function that propagates mass along them.

    To avoid skew, a hub's edges are salted (the ``lane`` column) and its mass is replicated for
    each salt value. Partitions lost to an executor failure are recomputed from the scratch table.
    """
    num_salts = F.ceil(F.count("*") / walk.lane_edges).alias("lanes")
    nodes = scratch.table(
        edges.groupBy(*_NODE_KEYS).agg(F.sum("weight").alias("total"), num_salts)
    )
    hubs = scratch.table(nodes.filter(F.col("lanes") > 1).drop("total"))
    hubs = broadcast_if_small(hubs, hubs.count())
    salt = F.pmod(F.xxhash64("target"), F.col("lanes")).alias("lane")
    transition_prob = (walk.damping * F.col("weight") / F.col("total")).alias("share")
    transitions = scratch.table(
        edges.join(nodes, _NODE_KEYS).select(
            *_NODE_KEYS, salt, "target", transition_prob
        )
    )
    num_partitions = estimate_num_partitions(
        edges.sparkSession, transitions.count(), _EDGES_PER_TASK
    )
    partitioned_edges = transitions.repartition(
        num_partitions, *_SALTED_NODE_KEYS
    ).sortWithinPartitions(*_SALTED_NODE_KEYS)

    def propagate(masses: DataFrame) -> DataFrame:
        exploded_salt = F.explode(
            F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1)
        )
        salted_masses = masses.join(hubs, _NODE_KEYS, "left").withColumn(
            "lane", exploded_salt
        )
        by_target = partitioned_edges.join(salted_masses, _SALTED_NODE_KEYS).groupBy(
            "graph", F.col("target").alias("node")
        )
        return by_target.agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))

    with cached(partitioned_edges):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        partitioned_edges.count()
        yield propagate


def _mass_by_graph(masses: DataFrame) -> dict[str, float]:
    return dict(masses.groupBy("graph").sum("mass").collect())
