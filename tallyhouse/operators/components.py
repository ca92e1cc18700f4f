"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each pair of steps roughly
halves path lengths, never increases the edge count, and never collects a node's neighbours in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import add_package_to_worker_path
from tallyhouse.sources.folders import materialise


def connected_components(df: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each step is checkpointed to ``checkpoint_dir``, so losing an executor
    only requires recomputing one step.
    """
    pairs_df = df.toDF("a", "b").filter("a != b")
    # Edges always point from the larger node to the smaller.
    edges_df = materialise(
        pairs_df.select(*named(node="greatest(a, b)", target="least(a, b)")),
        checkpoint_dir,
    )
    edges_df = materialise(_contract_edges_locally(edges_df), checkpoint_dir)
    while not _is_star_forest(edges_df):
        edges_df = materialise(_large_star(edges_df), checkpoint_dir)
        edges_df = materialise(_small_star(edges_df), checkpoint_dir)
    return edges_df.withColumnRenamed("target", "root")


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based nodes and edges ``(left[i], right[i])``."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        # Union-find: attach each edge's larger root to the smaller one, then compress paths.
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges_locally(edges_df: DataFrame) -> DataFrame:
    """Resolve components within each Arrow batch of sorted edges to reduce the work of the distributed steps."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sort so that the smallest node in a component also has the smallest index.
            nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
            left, right = (
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            root = find_component_roots(len(nodes), left, right)
            non_roots = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(non_roots), nodes.take(root[non_roots])],
                schema=batch.schema,
            )

    add_package_to_worker_path(edges_df.sparkSession)
    sorted_df = edges_df.repartitionByRange("target", "node").sortWithinPartitions(
        "target"
    )
    return sorted_df.mapInArrow(contract_batches, edges_df.schema).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to."""
    min_targets_df = _get_min_targets(edges_df).withColumnRenamed("node", "target")
    joined_df = skew_aware_join(
        edges_df, min_targets_df, ["target"], "left", spread_by=["node"]
    )
    return joined_df.select(
        "node", *named(target="coalesce(smallest, target)")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest target, and connect its other targets to that target."""
    joined_df = skew_aware_join(
        edges_df, _get_min_targets(edges_df), ["node"], "inner", spread_by=["target"]
    )
    return joined_df.select(
        *named(node="IF(target = smallest, node, target)", target="smallest")
    ).distinct()


def _get_min_targets(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(*named(smallest="min(target)"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge in either direction."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, target, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *named(points="any(points)", links="count(*)")
    )
    return degrees_df.filter("points AND links > 1").isEmpty()
