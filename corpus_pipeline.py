"""From raw documents to token ids: filter by quality and toxicity, drop near duplicates and benchmark text, encode.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to the shared work folder and starts the next from it.

A decision holds for a ``doc_id``: rows that repeat one go or stay together, and a
row without one stays. Null and empty texts are judged as texts without words.
An empty table gives an empty result, and columns other than ``doc_id`` and
``text`` only pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens.llm.decontamination import contaminated_documents
from profitlens.llm.near_duplicates import near_duplicates
from profitlens.llm.quality_model import classified_quality
from profitlens.llm.sentence_pieces import encode_pieces, piece_model
from profitlens.llm.tables import read_table, stored
from profitlens.llm.toxicity import classified_toxicity


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    scored = classified_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scored.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without toxic passages."""
    scored = classified_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near duplicates."""
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def untainted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    tainted = contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(tainted, "doc_id", "left_anti").select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", untainted_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table on."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
