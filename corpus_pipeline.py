"""The corpus pipeline: from raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, stored as Parquet, and decides about
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.llm.common import read_table, stored
from martforge.llm.language import UNKNOWN, identify, likeness_limits, train
from martforge.llm.line_dedup import drop_repeated_lines
from martforge.llm.packing import pack_documents
from martforge.llm.quality import quality_filter
from martforge.llm.simhash import drop_near_duplicates

#: A document stays if its language is at least this probable.
MIN_LANGUAGE_SCORE = 0.5


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that keep every quality rule."""
    return quality_filter(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with; all if it has no labels."""
    model = train(docs)
    if not model.langs:
        return docs
    found = identify(docs, model, limits=likeness_limits(docs, model))
    return found.where((found.lang_pred != UNKNOWN) & (found.score >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, radius=2, shingle_words=3)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_known_languages),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
