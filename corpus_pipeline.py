"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory. All but the last
return documents with an unchanged schema. The operators in ``funnelcast.llm`` define how nulls, ties and duplicate
rows are handled. Empty input produces empty output at every stage.

    spark-submit --py-files funnelcast.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from funnelcast.llm import minhash, mixing, quality_rules, queries, toxicity
from funnelcast.llm.tokenizer import Tokenizer
from funnelcast.session import build_session
from funnelcast.sources.scratch import checkpoint


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality_rules.drop_rejected(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The model trains on the labelled documents in ``sf_dir``, even those filtered upstream."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of 5-word shingles, keeping the smallest id in each cluster."""
    return minhash.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target token proportions by language and source."""
    tokenizer = Tokenizer.load(queries.TRAINING_TOKENIZER)
    return mixing.resample_documents(
        docs,
        queries.fit_language_classifier(docs),
        tokenizer,
        queries.build_mix_targets(docs),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result to the shared checkpoint directory as Parquet and reading it back."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the placements of the pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
