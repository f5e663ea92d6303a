"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.sources.scratch import materialise


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    normalised = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialise(normalised.filter(F.col("a") != F.col("b")).distinct())


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, which immediately contracts a star centred on its smallest node.
    Later iterations rank by a new hash, which shrinks any graph, even a long chain, by a constant factor.
    """

    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col) if iteration else F.col(node_col)

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    relabelled = df.join(lookup, node_col, "left").withColumn(
        node_col, F.coalesce("_label", node_col)
    )
    return relabelled.drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` in the edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration contracts the graph, and the number of iterations is logarithmic in its size.
    Iterations are materialised to shared storage, so losing an executor recomputes at most one.
    """
    edges = _simplify_edges(edges)
    label_history = []
    while not label_history or not edges.isEmpty():
        labels = materialise(_select_representatives(edges, len(label_history)))
        label_history.append(labels)
        edges = _simplify_edges(_relabel(_relabel(edges, "a", labels), "b", labels))
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = _relabel(previous_labels, "component", labels)
    return labels.select("node", "component")
