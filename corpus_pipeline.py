"""Pipeline from raw documents to packed training sequences. This module is part of ``streetbook.llm``.

Each stage consumes the output of the previous one, which is materialized as Parquet between stages. Every stage
except the last preserves the document schema. See each stage's operator for how it handles edge cases.
"""

from __future__ import annotations

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streetbook.llm import languages, line_rules, minhash, passages
from streetbook.llm.execution import Workspace
from streetbook.llm.queries import packing_manifest, read_table, training_sequences
from streetbook.llm.stages import run_stages
from streetbook.runtime import get_or_create_session
from streetbook.sinks.store import Store


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that are null, empty, short, repetitive or lose too much text."""
    return line_rules.filter_by_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on documents labeled with ``lang``, and drop those with no dominant known language.

    If no document is labeled, there is no training data, so all documents are kept.
    """
    model = languages.train_language_model(docs)
    return languages.filter_by_language(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Rows with no id or no words are always kept."""
    return minhash.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages from all but the lowest-id document, and drop documents left empty."""
    return passages.remove_duplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's position in the sequences. Null text yields only an end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return workspace.keep(STAGES[-1][1](spark, docs, sf_dir))


def prepare_corpus(store: Store, data_dir: str, version: str) -> dict[str, int]:
    """Write each stage's output to ``store``, and the training token ids to its ``sequences`` table.

    Returns the row count of each table. Rerunning with the same ``version`` skips completed stages.
    """
    stages = {
        name: partial(stage, store.spark, sf_dir=data_dir)
        for name, stage in STAGES[:-1]
    }
    docs = read_table(store.spark, data_dir, "documents")
    return run_stages(
        store, docs, f"{data_dir} {version}", stages | {"sequences": training_sequences}
    )


def main() -> None:
    """Run :func:`prepare_corpus` from the command line and print the row counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--store", required=True, help="the folder for each stage's table"
    )
    parser.add_argument(
        "--version", required=True, help="any name for this state of the documents"
    )
    args = parser.parse_args()
    print(
        json.dumps(
            prepare_corpus(
                Store(get_or_create_session(), args.store), args.data, args.version
            )
        )
    )


if __name__ == "__main__":
    main()
