"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from wattloom.llm.tables import MaterializedResult
from wattloom.operators.aggregates import aggregate


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``node`` is greater than ``other``, and drop self-loops and duplicates."""
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return oriented.where("node != other").distinct()


def _find_min_neighbours(edges: DataFrame, max_rows: int) -> MaterializedResult:
    return MaterializedResult(
        aggregate(edges, ["node"], {"root": "min(other)"}), "roots", max_rows
    )


def connected_components(edges: DataFrame) -> MaterializedResult:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``edges`` has the columns ``node`` and ``other``. The edge count never increases, the number of iterations is
    logarithmic in the component size, and a high-degree node costs no more than an aggregation and a salted join.
    """
    max_edges = edges.count()
    while True:
        canonical_edges = MaterializedResult(
            _canonicalize_edges(edges), "links", max_edges
        )
        roots = _find_min_neighbours(
            canonical_edges.rows, max_edges := canonical_edges.count
        )
        edges_with_roots = roots.join_to(
            canonical_edges.rows, "other", "node", columns=["node AS other", "root"]
        )
        if (
            roots.count == canonical_edges.count
            and edges_with_roots.where("root IS NOT NULL").isEmpty()
        ):
            return roots
        large_stars = edges_with_roots.selectExpr(
            "node", "coalesce(root, other) AS other"
        )
        small_stars = _find_min_neighbours(large_stars, max_edges).join_to(
            large_stars, "node", "other"
        )
        edges = small_stars.selectExpr(
            "explode(array(node, other)) AS node", "root AS other"
        )
