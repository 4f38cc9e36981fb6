"""Test connected components, tiled comparison, and text and vector near-duplicate detection against brute force."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.errors import InvalidInput
from funnelcast.llm import joins, queries
from funnelcast.llm.components import connected_components
from funnelcast.llm.embedding_dedup import assign_cells, find_near_duplicate_vectors
from funnelcast.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from funnelcast.llm.tiles import compare_in_tiles
from funnelcast.llm.words import split_words
from funnelcast.operators import expand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    prose,
    find_connected_components,
    split,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    collect_records,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\x00é", max_size=40), min_size=2, max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_words(pa.array(texts)[1:])
    expected = [word for text in texts[1:] for word in split(text)]
    assert np.diff(actual.bounds).tolist() == [len(split(text)) for text in texts[1:]]
    assert (
        len(set(zip(expected, actual.hashes(), strict=True)))
        == len(set(expected))
        == len(set(actual.hashes()))
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((10**12, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 500),
    ]
    actual = connected_components(
        make_df(spark, "a long, b long", [*edges, (600, 600), (None, 601)])
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_tiles_are_bounded_and_cover_each_probe_pair_once(spark, monkeypatch):
    monkeypatch.setattr(expand, "CHUNK_ROWS", 5)
    members = [(1, node, node % 3 == 0, 1) for node in range(120)] + [
        (2, 0, True, 1),
        (2, 200, False, 1),
    ]
    members += [(3, 7, False, 1), (3, 8, False, 1)]

    def list_pairs(tile):
        pairs = (
            (probe, other)
            for probe in tile.probes
            for other in tile.members[tile.is_due(probe, tile.members)]
        )
        return [
            (*sorted(tile.nodes[[probe, other]]), len(tile.nodes))
            for probe, other in pairs
        ]

    df = make_df(spark, "group long, node long, is_probe boolean, weight long", members)
    actual = collect_records(
        compare_in_tiles(
            df, df.select("node").distinct(), list_pairs, ["one", "other", "size"], 10
        )
    )
    expected = [
        (a, b) for a, b in combinations(range(120), 2) if a % 3 == 0 or b % 3 == 0
    ] + [(0, 200)]
    assert Counter((row["one"], row["other"]) for row in actual) == Counter(expected)
    assert max(row["size"] for row in actual) < 40


def duplicates_by_brute_force(texts, width):
    def get_shingles(text):
        words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = list(map(get_shingles, texts))
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in find_connected_components(range(len(texts)), edges).items()
    ]


@pytest.mark.parametrize("width, broadcast_ids", [(2, joins.MAX_BROADCAST_IDS), (5, 0)])
def test_text_near_duplicates_match_brute_force(
    spark, monkeypatch, width, broadcast_ids
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_ids)
    rng = random.Random(width)
    hot_text = prose(rng, 200)
    shared_prefix = prose(rng, 80)
    long_text = prose(rng, 30_000)
    chain = [prose(rng, 150)]
    for _ in range(12):
        chain.append(perturb_text(rng, chain[-1], 12 // width))
    unique_words = [f"w{i}" for i in range(100 + width - 1)]
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:-20]),
        " ".join(unique_words[21:]),
    ]
    texts = [
        *(perturb_text(rng, hot_text, rng.randrange(36 // width)) for _ in range(150)),
        *(f"{shared_prefix} {prose(rng, rng.randrange(1, 30))}" for _ in range(60)),
        *(prose(rng, 60) for _ in range(40)),
        *chain,
        *boundary_texts,
        *2 * EDGE_CASE_TEXTS,
        *[
            long_text,
            perturb_text(rng, long_text, 100),
            long_text[: len(long_text) // 2],
            hot_text.upper(),
            "one two",
            "two one",
            "É",
            "é",
        ],
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(
        documents(spark, texts).repartition(5), MinHash(width), block_shingles=30_000
    )
    assert_rows_equal(actual, duplicates_by_brute_force(texts, width))


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    text = prose(random.Random(1), 60)
    other = prose(random.Random(2), 60)
    rows = [
        (text, 5),
        (text, 5),
        (text, 7),
        (text, None),
        (text, None),
        (other, 8),
        (None, 8),
        (None, 9),
        ("", 10),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "text string, doc_id long", rows),
        "kept",
        "node",
        "count",
        "row",
        "component_id",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id"), [(5,), (None,), (None,), (8,), (9,), (10,)]
    )


def vector_links_by_brute_force(vectors, threshold):
    valid_vectors = {
        i: v
        for i, v in enumerate(vectors)
        if v and None not in v and np.isfinite(v).all() and any(v)
    }
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector) for i, vector in valid_vectors.items()
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if len(a) == len(b) and a @ b >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (i, degrees[i], root, i == root)
        for i, root in find_connected_components(range(len(vectors)), edges).items()
    ]


@pytest.mark.parametrize("width, threshold", [(4, 0.95), (24, 0.6)])
def test_vector_near_duplicates_match_brute_force(spark, width, threshold):
    rng = np.random.default_rng(width)
    centroid = rng.normal(size=width)
    invalid = [
        None,
        [],
        [0.0] * width,
        [None, *centroid[1:]],
        [math.nan, *centroid[1:]],
        [-math.inf, *centroid[1:]],
    ]
    vectors = [
        *rng.normal(size=(400, width)).tolist(),
        *(centroid + rng.normal(0, 0.2, (150, width))).tolist(),
        *[centroid.tolist()] * 50,
        *np.outer([1e200, 1e-200, -1], centroid).tolist(),
        *rng.normal(size=(20, 2)).tolist(),
        *2 * invalid,
    ]
    df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors)),
        "n_links",
        "node",
        "group",
        "kept",
    )
    actual = find_near_duplicate_vectors(df, threshold, cell_vectors=30)
    assert_rows_equal(actual, vector_links_by_brute_force(vectors, threshold))


def test_handles_duplicate_and_null_vector_ids(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.1]),
        (2, None),
        (None, [1.0, 0.0]),
    ]
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
        (None, 0, None, True),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, rows)), expected
    )


def test_assigns_vector_to_adjacent_cell_only_near_boundary():
    primary_cells, membership = assign_cells(
        np.array([[0.0, 1.0], [0.6, 0.8], [0.8, 0.6]]), np.eye(2), radius=0.3
    )
    assert primary_cells.tolist() == [1, 1, 0]
    assert membership.tolist() == [[False, True], [True, True], [True, False]]


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.text_duplicates, "documents", queries.TEXT_DUPLICATES_SQL),
        (queries.embedding_duplicates, "embeddings", queries.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["texts", "embeddings"],
)
def test_duplicates_match_reference_sql_on_sample_tables(
    spark, sample_data, query, table, statement
):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        assert_tables_equal(
            query(spark, str(data_dir)), connection.sql(statement).to_arrow_table()
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])
    assert_rows_equal(
        find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, [])), []
    )


def test_rejects_out_of_range_thresholds(spark):
    with pytest.raises(InvalidInput):
        MinHash(threshold=80)
    with pytest.raises(InvalidInput):
        find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, []), 95)
