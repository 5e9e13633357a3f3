"""From raw documents to token ids: clean, deduplicate, mask, mix and encode a corpus.

Each stage takes the documents that the one before it left, as a table on disk, so a lost
executor or a stopped run costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.llm import mixing, near_copies, personal_data, pieces, quality
from riskweave.session import FEW_ROWS, materialize, settings

MODEL = "$TOKENIZER_DIR/piece_bpe_32k.model"


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their source."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def sanitised_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data masked."""
    return personal_data.sanitise(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the weights of the sources ask for."""
    return mixing.mix(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids."""
    with settings(spark, FEW_ROWS):
        return materialize(pieces.with_pieces(docs, MODEL), "encoded")


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("personal data", sanitised_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
