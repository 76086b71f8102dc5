"""From raw documents to training tokens: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes the documents that the one before it kept, reads its own parameters and
tables from ``data_dir``, and returns documents; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.llm.jobs import piece_model, pseudonym_key
from corsia.llm.mixing import mix, mixed_texts
from corsia.llm.pieces import encode_pieces
from corsia.llm.pseudonyms import pseudonymise
from corsia.llm.quality_rules import judge_quality
from corsia.llm.simhash import near_duplicates
from corsia.llm.texts import stored
from corsia.sources.files import read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``chosen``."""
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the decision list learned from ``labels``."""
    return _only(docs, judge_quality(docs, read_table(spark, data_dir, "labels")).where("kept"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every SimHash group, the one with the smallest doc_id; rows that share an id are one document."""
    return _only(docs, near_duplicates(docs, shingle=4, distance=4).where("doc_id = component_id")).dropDuplicates(["doc_id"])


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with linked pseudonyms for personal values."""
    return _recounted(pseudonymise(docs, pseudonym_key(spark)).select(*docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What the weighted mix of sources takes of each document."""
    return _recounted(mixed_texts(docs, mix(docs)[1]))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids and byte spans of every document."""
    return encode_pieces(docs, piece_model()).select("doc_id", "ids", "ends")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
