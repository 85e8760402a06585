"""Connected components of a graph of any diameter."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import salted_join
from wickline.session import materialize

# Once the graph has contracted to this many edges, finish in memory to avoid a dozen tiny shuffles.
MAX_EDGES_IN_MEMORY = 200_000


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative of its ``component``, ignoring self-loops.

    Each iteration contracts every node to the minimum of its neighbourhood in a pseudo-random order and drops the
    resulting self-loops, which takes a logarithmic number of iterations (Lacki, Mirrokni and Wlodarczyk, 2018).
    Every iteration is materialized to shared storage to truncate the lineage. Salted joins spread the edges of
    high-degree nodes across tasks.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while edges.count() > max_edges_in_memory:
        mapping = materialize(_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint, other_endpoint in ("ab", "ba"):
            endpoint_mapping = mapping.toDF(endpoint, f"new_{endpoint}", "count")
            edges = salted_join(
                edges,
                endpoint_mapping.drop("count"),
                [endpoint],
                other_endpoint,
                counts=endpoint_mapping,
            )
        edges = materialize(
            _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))
        )

    labels = edges.coalesce(1).mapInPandas(
        _label_in_memory, edges.toDF("node", "component").schema
    )
    for mapping in reversed(mappings):
        propagated = salted_join(
            mapping, labels.toDF("name", "component"), ["name"], "node", "left"
        )
        labels = materialize(
            propagated.select(
                "node", F.coalesce("component", "name").alias("component")
            )
        )
    return labels


def min_reachable_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable over the edges ``a``-``b`` from each of the nodes ``0 .. num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("name"))
            for endpoint in "ab"
        )
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        F.min("first")["name"].alias("name"), F.count("*").alias("degree")
    )


def _label_in_memory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edge_arrays = [batch.to_numpy() for batch in batches]
    if edge_arrays:
        codes, nodes = pd.factorize(np.concatenate(edge_arrays).ravel())
        yield pd.DataFrame(
            {
                "node": nodes,
                "component": nodes[
                    min_reachable_nodes(len(nodes), codes[::2], codes[1::2])
                ],
            }
        )
