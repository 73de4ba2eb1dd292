"""From raw documents to packed training sequences: filter, deduplicate, mask secrets, pack.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve their input columns, and every stage returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import packing, quality
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.queries import SEQUENCE_TOKENS, document_pieces, read_table
from starloom.llm.randomness import RandomnessModel, bootstrap_samples
from starloom.llm.secret_scan import mask_secrets
from starloom.operators.snapshots import (
    materialize_result,
    stored_snapshot,
    temporary_snapshots,
)
from starloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate.

    The line classifier is trained on the ``labels`` table. Duplicate rows get the same result.
    """
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    model = quality.train_line_model(
        quality.sample_labelled_documents(*training_tables)
    )
    return quality.filter_by_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% 5-word shingle similarity, keeping the smallest id.

    Duplicate rows are reduced to one. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = mask_secrets(docs, RandomnessModel.train(bootstrap_samples(docs)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence position and binary token ids.

    Null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    packed_df = packing.pack(document_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, storing intermediate results as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = stored_snapshot(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages)


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    spark = build_session()
    with temporary_snapshots(spark):
        packing.assemble_sequences(run(spark, arguments.tables)).write.parquet(
            arguments.output
        )


if __name__ == "__main__":
    main()
