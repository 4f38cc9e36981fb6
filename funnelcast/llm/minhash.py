"""Near-duplicate document detection using MinHash, LSH banding and connected components.

1. Compute each document's signature: the minimum of each of many universal hash functions over its word shingles.
   Documents with identical shingle sets are collapsed into a single node up front.
2. Assign nodes whose signatures match on an entire band to the same bucket.
3. Compare the members of each bucket with its pivot (most central member). This resolves a cluster of duplicates in
   linear time.
4. If a bucket still spans multiple components, compare the members outside its largest component with all other
   members. No candidate pair that could merge two components is skipped, regardless of bucket size.
5. In each comparison, filter on signature similarity first, then confirm the edge on the full shingle sets.

With the default settings, the false negative rate is about 5e-6 for a pair exactly at the threshold and 6e-9 for a
pair at 0.85. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from funnelcast.errors import InvalidInput
from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.llm.components import connected_components, with_component
from funnelcast.llm.joins import broadcast_ids_if_small, skew_join
from funnelcast.llm.tiles import Tile, compare_in_tiles
from funnelcast.llm.words import mix64, split_words, flatten_text_bytes
from funnelcast.llm.workers import to_arrow_lists, apply_text_udf, valid_utf8_text
from funnelcast.sources.scratch import checkpoint

# Approximate number of shingles per tile block. Each document's signature counts as _SIGNATURE_WEIGHT extra shingles.
SHINGLES_PER_BLOCK = 2**19
_SIGNATURE_WEIGHT = 1024

_SHINGLES_PER_BATCH = 256
_SET_DIGEST_COLUMNS = ("set_sum", "set_mixed_sum")
_SKETCH_SCHEMA = (
    "n_shingles long, set_sum long, set_mixed_sum long, buckets array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words yields a
    single shingle containing all of them. Two documents are linked if the Jaccard similarity of their shingle sets
    is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise InvalidInput(
                f"Sizes must be positive, and the threshold above 0 and at most 1: {self}"
            )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.bands * self.band_size), dtype=np.uint64
        )

    @cached_property
    def _least_agreement(self) -> float:
        """Minimum number of matching signature values: five standard deviations below the mean at the threshold."""
        expected_matches = self.bands * self.band_size * self.threshold
        return expected_matches - 5 * math.sqrt(expected_matches * (1 - self.threshold))

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes, shingle_sets = words.hashes(), []
        for start, stop in pairwise(words.bounds.tolist()):
            shingles = word_hashes[start:stop]
            for offset in range(1, min(self.shingle_words, stop - start)):
                shingles = mix64(shingles[:-1]) + word_hashes[start + offset : stop]
            shingles = np.sort(shingles)
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a shingle set's signature: the minimum of each multiply-add hash function, reduced to 16 bits."""
        multipliers, addends = self._coefficients
        min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashes = (
                shingles[start : start + _SHINGLES_PER_BATCH, None] >> 32
            ) * multipliers
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return mix64(min_hashes).astype(np.uint16)

    def signatures(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self.signature(shingles).tobytes()
                for shingles in self.shingle_sets(texts)
            ],
            pa.binary(),
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the size and 128-bit digest of each text's shingle set, and its LSH bucket in every band."""
        shingle_sets = self.shingle_sets(texts)
        bands = np.array(
            [self.signature(shingles) for shingles in shingle_sets]
        ).reshape(-1, self.bands, self.band_size)
        buckets = mix64(np.arange(self.bands))
        for position in range(self.band_size):
            buckets = mix64(buckets + bands[:, :, position])
        digests = np.array(
            [(shingles.sum(), mix64(shingles).sum()) for shingles in shingle_sets],
            np.uint64,
        ).view(np.int64)
        columns = [
            np.array(list(map(len, shingle_sets)), np.int64),
            *digests.T,
            to_arrow_lists(buckets.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", *_SET_DIGEST_COLUMNS, "buckets"]
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        numerator, denominator = self._exact_threshold
        return denominator * intersection_size >= numerator * (
            len(left) + len(right) - intersection_size
        )

    def links(self, tile: Tile) -> list[tuple[int, int]]:
        """Return the confirmed near-duplicate edges in a tile, skipping pairs that are already connected."""
        signatures = (
            flatten_text_bytes(tile.rows["signature"])[0]
            .view(np.uint16)
            .reshape(len(tile.nodes), -1)
        )
        components = tile.rows["component"].to_numpy().copy()
        n_prior_bands = tile.rows["band"][0].as_py()
        get_sets = cache(lambda: self.shingle_sets(tile.rows["text"]))
        edges = []
        for probe in tile.probes:
            candidates = tile.members[
                tile.is_due(probe, tile.members)
                & (components[tile.members] != components[probe])
            ]
            hash_matches = signatures[candidates] == signatures[probe]
            passes_filter = (
                np.count_nonzero(hash_matches, axis=1) >= self._least_agreement
            )
            # A pair that shares multiple buckets is only compared in the first one.
            shared_bands = (
                hash_matches[passes_filter]
                .reshape(-1, self.bands, self.band_size)[:, :n_prior_bands]
                .all(axis=2)
            )
            for candidate in candidates[passes_filter][~shared_bands.any(axis=1)]:
                if components[candidate] != components[probe] and self.are_similar(
                    get_sets()[probe], get_sets()[candidate]
                ):
                    components[components == components[candidate]] = components[probe]
                    edges.append((tile.nodes[probe], tile.nodes[candidate]))
        return edges


def _find_candidate_buckets(node_sketches: DataFrame) -> DataFrame:
    """Return the members of all multi-node buckets. ``company`` is the total size of those containing the node."""
    memberships = node_sketches.select(
        "node", posexplode("buckets").alias("band", "bucket")
    )
    collisions = skew_join(
        memberships, memberships.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    return collisions.select(
        "node",
        "band",
        "bucket",
        F.sum("count").over(Window.partitionBy("node")).alias("company"),
    )


def _with_pivots(memberships: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``, the member with the highest ``company``.

    If the other members are variants of one document, this selects the original.
    """
    pivots = memberships.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("pivot")
    )
    return skew_join(memberships.drop("company"), pivots, "bucket")


def _get_candidate_texts(
    documents: DataFrame,
    node_sketches: DataFrame,
    memberships: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the text, signature and weight of each node that shares a bucket, without shuffling the other texts."""
    candidate_ids = broadcast_ids_if_small(memberships.select("node").distinct())
    texts = documents.withColumnRenamed("doc_id", "node").join(
        candidate_ids, "node", "left_semi"
    )
    texts = texts.withColumn("text_hash", xxhash64("text")).dropDuplicates(
        ["node", "text_hash"]
    )
    return texts.join(
        node_sketches.select("node", "text_hash", "n_shingles"), ["node", "text_hash"]
    ).select(
        "node",
        "text",
        apply_text_udf(texts, minhash.signatures, "binary").alias("signature"),
        (col("n_shingles") + _SIGNATURE_WEIGHT).alias("weight"),
    )


def _group_by_pivot(memberships: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, so a pair is compared once even if it shares multiple buckets."""
    pairs = memberships.select("pivot", "node").distinct()
    return pairs.selectExpr(
        "pivot AS group",
        "node",
        "node = pivot AS is_probe",
        "node AS component",
        "0 AS band",
    )


def _find_unresolved_buckets(
    memberships: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    Pivots are excluded because they have already been compared with every member.
    """
    members = with_component(memberships.filter("node != pivot"), components)
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", struct("count", "component")).alias("largest"),
            count("*").alias("spanned"),
        )
        .filter("spanned > 1")
    )
    return skew_join(members, unresolved_buckets, "bucket").selectExpr(
        "bucket AS group",
        "node",
        "component != largest AS is_probe",
        "component",
        "band",
    )


def _find_duplicate_components(
    documents: DataFrame,
    node_sketches: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    memberships = checkpoint(
        _with_pivots(checkpoint(_find_candidate_buckets(node_sketches)))
    )
    candidates = checkpoint(
        _get_candidate_texts(documents, node_sketches, memberships, minhash)
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        weighted_groups = checkpoint(
            groups.join(candidates.select("node", "weight"), "node")
        )
        return compare_in_tiles(
            weighted_groups,
            candidates.drop("weight"),
            minhash.links,
            ["one", "other"],
            block_shingles,
        )

    pivot_components = connected_components(find_edges(_group_by_pivot(memberships)))
    return connected_components(
        pivot_components.union(
            find_edges(_find_unresolved_buckets(memberships, pivot_components))
        )
    )


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for every row.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing, and is kept with a
    null component. Rows that share an id are treated as one document, which has the edges of all its texts. Texts
    are never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    documents = documents.select(col("doc_id").cast("long"), valid_utf8_text())
    sketched_docs = documents.withColumn(
        "sketch", apply_text_udf(documents, minhash.sketches, _SKETCH_SCHEMA)
    )
    sketches = checkpoint(
        sketched_docs.select("doc_id", xxhash64("text").alias("text_hash"), "sketch.*")
    )
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = F.min(
        struct(col("doc_id").alias("node"), "text_hash", "n_shingles", "buckets")
    )
    node_sketches = checkpoint(
        sketches.filter(can_link)
        .groupBy(*_SET_DIGEST_COLUMNS)
        .agg(representative.alias("first"))
        .select(*_SET_DIGEST_COLUMNS, "first.*")
    )
    doc_nodes = skew_join(
        sketches.drop("buckets"),
        node_sketches.select(*_SET_DIGEST_COLUMNS, "node"),
        *_SET_DIGEST_COLUMNS,
        how="left",
    )
    doc_nodes = doc_nodes.withColumn(
        "node", when(can_link, col("node")).otherwise(col("doc_id"))
    )
    return with_component(
        doc_nodes,
        _find_duplicate_components(documents, node_sketches, minhash, block_shingles),
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` marks as ``kept``, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are retained.
    """
    dedup_status = (
        find_near_duplicates(documents, minhash).groupBy("doc_id", "kept").count()
    )
    duplicates = checkpoint(dedup_status.filter("NOT kept OR count > 1"))
    unaffected_rows = documents.join(
        broadcast_ids_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_rows = documents.join(
        broadcast_ids_if_small(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    first_row = min_by(struct("*"), coalesce("text", lit("")))
    deduplicated = unaffected_rows.unionByName(
        duplicate_id_rows.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
    )
    return documents.limit(0).unionByName(deduplicated)
