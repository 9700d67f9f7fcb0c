"""Connected components by randomized contraction (Bögeholz, Brand and Todor 2020)."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.limits import max_task_rows
from skyledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that an edge (``a``, ``b``) links to another node.

    Each iteration merges a node into the lowest-hash node among itself and its neighbours. The
    hash is reseeded every iteration, so a constant fraction of nodes is eliminated each time, even
    in a path graph. The number of iterations is therefore logarithmic, and the task and file counts
    shrink with the graph. Node IDs are 64-bit integers, and a component's ID is one of its nodes.
    """
    a, b = F.col("a"), F.col("b")
    edges = materialize(edges.filter(a != b).select(a, b))
    leader_mappings = []
    for iteration in count():
        if not (num_partitions := math.ceil(4 * edges.count() / max_task_rows(edges))):
            break
        edges = edges.coalesce(num_partitions)
        candidates = edges.select(
            F.stack(F.lit(4), a, a, a, b, b, a, b, b).alias("node", "choice")
        )
        leader = F.min_by("choice", F.xxhash64(F.lit(iteration), "choice"))
        leaders = materialize(
            candidates.groupBy("node")
            .agg(leader.alias("leader"))
            .coalesce(num_partitions)
        )
        leader_mappings.append(leaders)
        edges = materialize(
            edges.join(leaders.toDF("a", "new_a"), "a")
            .join(leaders.toDF("b", "new_b"), "b")
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .filter(a != b)
            .distinct()
            .coalesce(num_partitions)
        )

    components = edges.toDF("node", "component").limit(0)
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components
