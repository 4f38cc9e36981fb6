"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Some members of a group are *probes*, which must be compared with every other member. Probes and members are each
hash-partitioned into blocks, and a *tile* pairs one probe block with one member block. A large group is therefore
distributed across the cluster as many tiles. Pairs exist only within a task and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, when

from funnelcast.functions.values import clamp
from funnelcast.llm.joins import skew_join
from funnelcast.llm.workers import prepare_workers
from funnelcast.operators.expand import repeat_rows

_ROWS_PER_RESULT_BATCH = 4096


class Tile(NamedTuple):
    """A tile's ``rows``, with the row indices of its probe block and member block."""

    rows: pa.RecordBatch
    nodes: np.ndarray
    is_probe: np.ndarray
    probes: np.ndarray
    members: np.ndarray

    def is_due(
        self, probe_indices: np.ndarray | int, member_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs this tile should compare.

        A pair of probes occurs in both orders, so keep only the one with the lower node ID on the probe side.
        """
        return ~self.is_probe[member_indices] | (
            self.nodes[probe_indices] < self.nodes[member_indices]
        )


def _assign_tiles(
    members: DataFrame, payloads: DataFrame, block_weight: int
) -> DataFrame:
    probe_weight = F.sum(when(col("is_probe"), col("weight")))
    # Probes are replicated to every member block, so groups with fewer probes can afford smaller member blocks.
    member_block_weight = clamp(4 * probe_weight, block_weight / 8, block_weight)
    grid_shapes = members.groupBy("group").agg(
        ceil(probe_weight / block_weight).alias("height"),
        ceil(F.sum("weight") / member_block_weight).alias("width"),
    )
    with_blocks = skew_join(
        members, grid_shapes.filter("height > 0"), "group"
    ).withColumns(
        {
            "row": expr("CASE WHEN is_probe THEN pmod(xxhash64(node), height) END"),
            "column": expr("pmod(xxhash64(node), width)"),
        }
    )
    # Replicate each member to every tile in its grid column, and each probe also to the other tiles in its grid row.
    with_payloads = skew_join(with_blocks, payloads, "node").withColumn(
        "n_tiles", expr("height + if(is_probe, width - 1, 0)")
    )
    tile_id_sql = "if(nth < height, nth * width + column, row * width + (column + nth - height + 1) % width)"
    return (
        repeat_rows(with_payloads, "n_tiles", "nth")
        .withColumn("tile", expr(tile_id_sql))
        .withColumns(
            {
                "probes_here": expr("tile div width <=> row"),
                "is_here": expr("nth < height"),
            }
        )
        .drop("weight", "height", "width", "row", "column", "n_tiles", "nth")
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Regroup sorted batches by tile. Most tiles have too few rows to be worth sending to Python individually."""

    def iter_tile_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            group_ids = batch["group"].to_numpy()
            tile_ids = batch["tile"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (group_ids[1:] != group_ids[:-1]) | (tile_ids[1:] != tile_ids[:-1])
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield (group_ids[start], tile_ids[start]), batch.slice(
                    start, stop - start
                )

    for _, tile_slices in groupby(iter_tile_slices(), itemgetter(0)):
        rows = pa.concat_batches([tile_slice for _, tile_slice in tile_slices])
        nodes, is_probe, in_probe_block, in_member_block = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("node", "is_probe", "probes_here", "is_here")
        )
        yield Tile(
            rows,
            nodes,
            is_probe,
            np.flatnonzero(in_probe_block),
            np.flatnonzero(in_member_block),
        )


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[Tile], list[tuple[int, ...]]],
    result_columns: list[str],
    block_weight: int,
) -> DataFrame:
    """Apply ``compare`` to every tile and return the resulting integer tuples as a DataFrame.

    ``members`` has the columns ``group``, ``node``, ``is_probe`` and a positive ``weight``. Each block's total weight
    is limited to roughly ``block_weight``. ``payloads`` holds the data to compare for each ``node``. Extra columns
    from both inputs are passed through to the tile.
    """
    prepare_workers(members.sparkSession)

    def to_record_batch(results: list[tuple[int, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(results, np.int64).reshape(-1, len(result_columns)).T),
            result_columns,
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results: list[tuple[int, ...]] = []
        for tile in _iter_tiles(batches):
            results += compare(tile)
            if len(results) >= _ROWS_PER_RESULT_BATCH:
                yield to_record_batch(results)
                results = []
        yield to_record_batch(results)

    partitioned = _assign_tiles(members, payloads, block_weight).repartition(
        "group", "tile"
    )
    schema = ", ".join(f"{name} long" for name in result_columns)
    return partitioned.sortWithinPartitions("group", "tile", "node").mapInArrow(
        compare_partition, schema
    )
