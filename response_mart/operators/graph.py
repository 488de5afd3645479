"""Connected components by alternating stars.

Every round links each node's larger neighbours to its smallest neighbour (large
star), then its smaller neighbours to the smallest one (small star). Paths halve as
they go, so the rounds grow with the logarithm of a component's length. The loop
ends when a round changes no link; the links are checkpointed to the shared folder
each round, so a lost executor recomputes from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from response_mart.session import shared_root


def component_labels(links: DataFrame) -> DataFrame:
    """Columns (node, component) for the nodes of ``links``; component is the smallest node linked to it.

    ``links`` has two columns of one orderable type; direction, repeats, links of
    a node to itself and NULL ends do not matter. Nodes without a link to another
    node are left out.
    """
    shared_root(links.sparkSession)  # makes sure a reliable checkpoint folder is set
    one, other = links.columns
    down = (links.where(F.col(one) != F.col(other))
            .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("to")).distinct().checkpoint())
    state = None
    while True:
        both = down.union(down.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(smallest, "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(smallest, "node").where(F.col("to") > F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
        down = small.union(smallest.select("node", F.col("least").alias("to"))).distinct().checkpoint()
        last, state = state, down.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == last:
            return down.select("node", F.col("to").alias("component"))


def connected_components(nodes: DataFrame, links: DataFrame, node: str, hub: str) -> DataFrame:
    """Columns (node, component, component_size) for nodes linked through shared hubs.

    ``nodes`` holds every node (one column ``node``); ``links`` holds (hub, node)
    pairs. component is the smallest node of the component.
    """
    members = links.select(F.col(hub).alias("hub"), F.col(node).alias("n")).distinct()
    first = members.groupBy("hub").agg(F.min("n").alias("first"))
    labels = component_labels(members.join(first, "hub").select("n", "first"))
    labelled = (nodes.select(F.col(node).alias("node")).distinct().join(labels, "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labelled.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")
