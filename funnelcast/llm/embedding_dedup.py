"""Find near-duplicate vectors with an exact range join on the unit sphere.

For unit vectors, a cosine similarity of at least ``t`` means a distance of at most ``sqrt(2 - 2t)``. Each vector's
home cell is the Voronoi cell of its nearest pivot. The line to a vector in another cell crosses the boundary between
the two pivots, so by the triangle inequality only vectors within that distance of the boundary can match across it.
These are replicated to the other cell, in one direction per pair of cells, and each cell is then joined independently.

The pivots only affect performance, never the result. Clustered vectors are replicated to few cells. Uniformly
distributed high-dimensional vectors are near most boundaries, so the cost approaches that of an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, size, xxhash64

from funnelcast.errors import InvalidInput
from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.llm.components import connected_components, with_component
from funnelcast.llm.joins import skew_join
from funnelcast.llm.tiles import Tile, compare_in_tiles
from funnelcast.llm.workers import to_matrix, prepare_workers
from funnelcast.operators.sampling import sample_exactly
from funnelcast.sources.scratch import checkpoint

VECTORS_PER_CELL = 4096
# Caps the pivot broadcast at 32 MiB. With too few pivots for the data, cells are split into more tiles.
MAX_PIVOT_VALUES = 2**22

_DOT_PRODUCTS_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-6
_DIGEST_COLUMNS = ("digest", "second_digest")
_IS_VALID_EMBEDDING_SQL = (
    "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    " AND vec_id IS NOT NULL"
)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Scaling by powers of two is exact and prevents overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = _rescale_vectors(vectors)
    return vectors / norms[:, None]


def _choose_pivots(points: DataFrame, cell_vectors: int, seed: int) -> np.ndarray:
    """Sample pivots from the points and return them as unit vectors, zero-padded to the largest dimension."""
    n_points, max_dim = points.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    n_pivots = min(
        math.ceil(n_points / cell_vectors), max(1, MAX_PIVOT_VALUES // max_dim)
    )
    sample = (
        sample_exactly(points.select("node", "embedding"), "node", n_pivots, seed)
        .toArrow()
        .sort_by("node")
    )
    padded = [
        np.pad(vector.values, (0, max_dim - len(vector)))
        for vector in sample["embedding"]
    ]
    return _normalise_vectors(np.reshape(padded, (-1, max_dim)))


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a boolean mask of all the cells it is assigned to."""
    cosines = unit_vectors @ pivots[:, : unit_vectors.shape[1]].T
    home_cells = cosines.argmax(axis=1)
    cells = np.arange(len(pivots))
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= radius * pivot_distances + _ROUNDING_TOLERANCE
    )
    # To balance the load, compare cross-cell pairs in the higher cell if the index sum is even, otherwise the lower.
    is_target_cell = (cells >= home_cells[:, None]) == (
        (cells + home_cells[:, None]) % 2 == 0
    )
    return home_cells, near_boundary & is_target_cell


def _build_cell_members(
    points: DataFrame, pivots: np.ndarray, radius: float
) -> DataFrame:
    """Assign points to groups by cell and vector dimension, marking each point as a probe in its home cell."""
    prepare_workers(points.sparkSession)
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)
    chunk_size = max(1, _DOT_PRODUCTS_PER_BATCH // max(pivots.shape))

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims).tolist():
                same_dim_rows = batch.filter(dims == dim)
                for start in range(0, len(same_dim_rows), chunk_size):
                    chunk = same_dim_rows.slice(start, chunk_size)
                    unit_vectors = _normalise_vectors(
                        to_matrix(chunk["embedding"], dim)
                    )
                    home, cell_mask = assign_cells(
                        unit_vectors, broadcast_pivots.value, radius
                    )
                    rows, cells = np.nonzero(cell_mask)
                    columns = [
                        dim * len(broadcast_pivots.value) + cells,
                        chunk["node"].take(rows),
                        cells == home[rows],
                    ]
                    yield pa.record_batch(columns, ["group", "node", "is_probe"])

    members = points.select("node", "embedding").mapInArrow(
        assign_groups, "group long, node long, is_probe boolean"
    )
    return members.withColumn("weight", lit(1))


def _cluster_tile(tile: Tile, threshold: float) -> list[tuple[int, int, int]]:
    """Return each linked node with its link count and component representative, both local to the tile."""
    embeddings = tile.rows["embedding"]
    copies = tile.rows["copies"].to_numpy()
    vectors, norms = _rescale_vectors(to_matrix(embeddings, len(embeddings[0])))
    unit_vectors = vectors / norms[:, None]
    member_unit_vectors = unit_vectors[tile.members].T
    n_links = np.zeros(len(vectors), np.int64)
    labels = tile.nodes.copy()
    chunk_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(vectors))
    for start in range(0, len(tile.probes), chunk_size):
        probes = tile.probes[start : start + chunk_size]
        is_candidate = (
            unit_vectors[probes] @ member_unit_vectors
            >= threshold - _ROUNDING_TOLERANCE
        )
        probes = probes[is_candidate.any(axis=1)]
        members = tile.members[is_candidate.any(axis=0)]
        cosines = (
            vectors[probes]
            @ vectors[members].T
            / np.outer(norms[probes], norms[members])
        )
        is_linked = (cosines >= threshold) & tile.is_due(probes[:, None], members)
        n_links[probes] += is_linked @ copies[members]
        n_links[members] += copies[probes] @ is_linked
        for row in np.flatnonzero(is_linked.any(axis=1)):
            labels_to_merge = np.append(
                labels[members[is_linked[row]]], labels[probes[row]]
            )
            if labels_to_merge.min() < labels_to_merge.max():
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return list(
        zip(*(column[n_links > 0].tolist() for column in (tile.nodes, n_links, labels)))
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    cell_vectors: int = VECTORS_PER_CELL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for every row.

    Two vectors are linked if they have the same dimension and their cosine similarity, in double precision, is at
    least ``threshold``. Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Rows with a null id are also unlinked, and are kept with a null component. Rows that share an id are treated as one
    vector, the smallest valid one among them. Other columns are ignored, and empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise InvalidInput(
            f"A cosine lies between -1 and 1, which {threshold} does not"
        )
    embeddings = embeddings.select(col("vec_id").cast("long"), "embedding")
    vectors = (
        embeddings.filter(_IS_VALID_EMBEDDING_SQL)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    vectors = checkpoint(
        vectors.withColumns(
            {name: xxhash64(lit(name), "embedding") for name in _DIGEST_COLUMNS}
        )
    )
    # Deduplicate identical vectors so that any number of copies enters the join as a single point.
    points = checkpoint(
        vectors.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    pivots = _choose_pivots(points, cell_vectors, seed)
    members = checkpoint(
        _build_cell_members(points, pivots, radius=math.sqrt(2 - 2 * threshold))
    )
    compare = partial(_cluster_tile, threshold=threshold)
    matches = checkpoint(
        compare_in_tiles(
            members,
            points.drop(*_DIGEST_COLUMNS),
            compare,
            ["node", "links", "reached"],
            2 * cell_vectors,
        )
    )
    per_point = with_component(
        points.drop("embedding"),
        connected_components(matches.select("node", "reached")),
    )
    per_point = per_point.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    per_vector = skew_join(vectors.drop("embedding"), per_point, *_DIGEST_COLUMNS)
    return skew_join(
        embeddings.select("vec_id"), per_vector, "vec_id", how="left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
