"""Prepare a document table for training, stage by stage.

Each stage takes (spark, documents, folder of the tables) and returns the documents it keeps or
changes; the last one returns the packed layout. ``run`` writes what a stage returns as Parquet
in the session's shared checkpoint folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldora.llm.mixing import mixed_documents
from saldora.llm.near_text import without_near_copies
from saldora.llm.packing import pack
from saldora.llm.pii import without_personal_data
from saldora.llm.quality import good_documents
from saldora.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def hide_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share of the mix; documents taken twice appear twice."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 1024 tokens."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_copies),
    ("personal data", hide_persons),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
