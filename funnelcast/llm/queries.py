"""Queries that run the operators with production settings on a directory of standard corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, map_from_arrays

from funnelcast.llm import mixing, packing, quality_classifier, quality_rules, toxicity
from funnelcast.llm.embedding_dedup import find_near_duplicate_vectors
from funnelcast.llm.licences import scan_licences
from funnelcast.llm.minhash import MinHash, find_near_duplicates
from funnelcast.llm.token_counts import count_tokens
from funnelcast.llm.tokenizer import Tokenizer
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import read_parquet, table_path

QUALITY_THRESHOLD = 0.3

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
MIXED_TOKEN_SHARE = 0.5

# Reference DuckDB SQL for the two near-duplicate queries, not designed to scale. Tests compare it with the Spark results.
TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), sets AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        if(len(words) < 2, words, list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:])]))
            AS shingles,
        len(shingles) AS n_shingles
    FROM lowered
), members AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id AS one, other.vec_id AS other
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
"""


class HoldoutFold(NamedTuple):
    """A fold of documents whose labels are held out from training so they can be used to evaluate the classifier."""

    label: str
    n_folds: int
    fold: int

    def contains(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_corpus_table(spark, data_dir, "labels")
        return labels.filter(~self.contains()).select(
            "doc_id", col(self.label).cast("int").alias("label")
        )

    def verdicts(
        self, scored: DataFrame, threshold: float, *extra_columns: str
    ) -> DataFrame:
        predicted = (col("score") >= threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id",
            self.contains().alias("held_out"),
            "score",
            predicted,
            *extra_columns,
        )


QUALITY_HOLDOUT = HoldoutFold("quality", n_folds=5, fold=0)
TOXICITY_HOLDOUT = HoldoutFold("toxic", n_folds=3, fold=1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), f"Table {name}")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(
        read_corpus_table(spark, data_dir),
        TOXICITY_HOLDOUT.training_labels(spark, data_dir),
    )


def fit_language_classifier(documents: DataFrame) -> mixing.DomainClassifier:
    return mixing.train_domain_classifier(documents, "lang", list(LANGUAGE_WEIGHTS))


def build_mix_targets(documents: DataFrame) -> mixing.MixTargets:
    """Target half of the tokens without upsampling, using fixed language weights and temperature-scaled source weights."""
    source_weights = mixing.compute_temperature_weights(documents, "source")
    return mixing.MixTargets(
        LANGUAGE_WEIGHTS, source_weights, token_share=MIXED_TOKEN_SHARE, max_rate=1.0
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    capacity = packing.SequenceCapacity()
    tokenizer = Tokenizer.load(TRAINING_TOKENIZER)
    return packing.pack_sequences(
        packing.tokenize_and_split(
            documents, tokenizer, capacity.tokens, END_OF_DOCUMENT
        ),
        capacity,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality classifier score and its highest-attention passage."""
    documents = read_corpus_table(spark, data_dir)
    model = quality_classifier.train_quality(
        documents, QUALITY_HOLDOUT.training_labels(spark, data_dir)
    )
    scored = quality_classifier.score_quality(documents, model)
    return QUALITY_HOLDOUT.verdicts(
        scored, QUALITY_THRESHOLD, "n_passages", "top_passage", "top_attention"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and results under the base and standard policies."""
    ledger = quality_rules.with_quality_metrics(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    base_failed = quality_rules.BASE_POLICY.failures(col("failure_bits")) != 0
    return quality_rules.apply_policy(ledger.withColumn("base_failed", base_failed))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    return pack_documents(read_corpus_table(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    with_counts = count_tokens(
        read_corpus_table(spark, data_dir), Tokenizer.load(COUNTING_TOKENIZER)
    )
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, fitted sampling rate and number of copies in the data mix."""
    documents = read_corpus_table(spark, data_dir)
    features = mixing.with_mixing_features(
        documents,
        fit_language_classifier(documents),
        Tokenizer.load(TRAINING_TOKENIZER),
    )
    features = checkpoint(
        features.select("doc_id", "source", "n_tokens", "posteriors", "draw")
    )
    sampled = mixing.with_copy_counts(
        features, mixing.fit_sampling_rates(features, build_mix_targets(features))
    ).drop("draw")
    return sampled.withColumn(
        "posteriors", map_from_arrays(lit(list(LANGUAGE_WEIGHTS)), "posteriors")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return TOXICITY_HOLDOUT.verdicts(scored, toxicity.THRESHOLD)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at Jaccard similarity >= 0.8 over word bigrams."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), MinHash(shingle_words=2)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_corpus_table(spark, data_dir)).select(
        "doc_id", "licences", "category", "sentence_ids"
    )
