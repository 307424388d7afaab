"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.sources.scratch import ScratchDir, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (a, b) to the ``root`` of its component.

    Each round relabels every node to the minimum-hash node among itself and its neighbours.
    This removes a constant fraction of the nodes on average, so even a long chain converges in a
    logarithmic number of rounds. Adjacency lists are never materialised.
    """
    a, b = F.col("a"), F.col("b")
    with ScratchDir(edges.sparkSession) as scratch:
        mappings = []
        while True:
            normalized = (
                edges.filter(a != b)
                .select(F.least(a, b), F.greatest(a, b))
                .toDF("a", "b")
            )
            edges = scratch.table(normalized.distinct())
            if edges.isEmpty():
                break
            hashes = (F.xxhash64(endpoint, F.lit(len(mappings))) for endpoint in (a, b))
            hashed_nodes = (
                F.struct(h.alias("draw"), n.alias("root"))
                for h, n in zip(hashes, (a, b))
            )
            candidates = edges.select(
                F.explode(F.array(a, b)), F.least(*hashed_nodes)
            ).toDF("node", "offer")
            mapping = candidates.groupBy("node").agg(
                F.min_by("offer.root", "offer.draw").alias("root")
            )
            mappings.append(scratch.table(mapping))
            for endpoint in ("a", "b"):
                relabelled = edges.join(
                    mappings[-1].withColumnRenamed("node", endpoint), endpoint
                )
                edges = relabelled.drop(endpoint).withColumnRenamed("root", endpoint)

        roots = edges.toDF("node", "root").limit(0)
        for mapping in reversed(mappings):
            resolved = mapping.join(roots.toDF("root", "final"), "root", "left")
            roots = resolved.select("node", F.coalesce("final", "root").alias("root"))
        return materialize(roots)
