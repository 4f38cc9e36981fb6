"""End-to-end pipeline tests on a synthetic corpus seeded with low-quality, toxic and duplicate documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from funnelcast.sources.scratch import checkpoint
from tests.llm.corpus import (
    SYLLABLES,
    perturb_text,
    inject_insults,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [6, 2, 2, 2], k=500)
    texts = [prose(rng, rng.randrange(150, 250), lang) for lang in languages]
    low_quality_ids = range(40)
    toxic_ids = range(40, 140)
    duplicate_ids = range(460, 500)
    clean_ids = range(140, 460)
    for i in low_quality_ids:
        texts[i] = [None, "", "too short", junk(rng, 100)][min(i, 3)]
    for i in toxic_ids:
        texts[i] = inject_insults(rng, texts[i])
    for i in duplicate_ids:
        texts[i] = perturb_text(rng, texts[200 + i % 5], i % 3)
    rows = [
        (i, text, languages[i], rng.choice(["hot"] * 8 + ["rare", None]))
        for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[300]]),
        "kept",
        "score",
        "rate",
        "length",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        (i, int(i not in low_quality_ids), int(i in toxic_ids))
        for i in range(500)
        if i % 4
    ]
    make_df(spark, LABEL_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    _, rule_filtered, screened, deduplicated, mixed, packed = (
        sorted(row["doc_id"] for row in collect_records(df)) for df in results
    )
    assert rule_filtered == sorted([*toxic_ids, *clean_ids, *duplicate_ids, 300])
    assert screened == sorted([*clean_ids, *duplicate_ids, 300])
    assert deduplicated == list(clean_ids)
    assert packed == mixed == sorted(set(mixed) & set(clean_ids))
    assert len(mixed) / len(clean_ids) == pytest.approx(0.5, abs=0.12)
    assert Counter(rows[i][3] for i in mixed)["hot"] / len(mixed) < 0.7


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
