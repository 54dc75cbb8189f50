"""Connected components over document ids, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.checkpoints import checkpoint_and_clean_shuffles
from skyledger.operators.joins import with_totals


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``doc_id`` to a ``component_id``, the minimum id in its component.

    The minimum document itself has no output row. The number of iterations is logarithmic in the component
    size. Each uses an aggregation and a join, which Spark can split when a high-degree document causes skew.
    """
    edges = checkpoint_and_clean_shuffles(_canonicalize_edges(pairs))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("b", "a"))
        large_star = _with_min_neighbour(symmetric_edges).where(F.col("b") > F.col("a"))
        edges = _canonicalize_edges(large_star.select("b", F.least("a", "least")))
        small_star = _with_min_neighbour(edges)
        edges = checkpoint_and_clean_shuffles(
            _canonicalize_edges(
                small_star.select(F.explode(F.array("a", "b")), "least")
            )
        )
    return edges.toDF("doc_id", "component_id")


def relabel_by_component(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its component id, leaving unmatched ids unchanged."""
    joined = df.join(components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).drop(
        "_component"
    )


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id ``a`` to the smaller id ``b``, and deduplicate."""
    edges = pairs.toDF("a", "b").where(F.col("a") != F.col("b"))
    return edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_totals(edges, "a", least=F.min("b"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every document with an edge to a smaller id has degree one."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("end", "doc_id"))
    degrees = endpoints.groupBy("doc_id").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
