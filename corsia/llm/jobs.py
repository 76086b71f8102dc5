"""The operators over the tables of a data folder; each job is ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corsia.llm.language_id import identify_languages
from corsia.llm.language_model import score_texts
from corsia.llm.mixing import mix
from corsia.llm.pieces import encode_pieces
from corsia.llm.pseudonyms import pseudonymise
from corsia.llm.quality_rules import judge_quality
from corsia.llm.repeats import remove_repeats
from corsia.llm.simhash import near_duplicates
from corsia.llm.token_counts import count_tokens
from corsia.llm.vector_links import linked_vectors
from corsia.llm.whitening import whiten
from corsia.sources.files import read_table

#: The session setting that holds the pseudonym key; set it to a secret of your own.
KEY_SETTING = "spark.corsia.pseudonym.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the session; without one a random key is set, so pseudonyms agree within this session only."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document, beside its source's target."""
    return taken_words(*mix(read_table(spark, data_dir, "documents")))


def taken_words(sizes: DataFrame, pieces: DataFrame, most: int = 2) -> DataFrame:
    """What the mix takes of each row of ``sizes``; rows of one id share what is taken of it, none over ``most`` times its size."""
    taken = pieces.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("all_taken"))
    before = Window.partitionBy("doc_id").orderBy("source", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce("all_taken", F.lit(0)) - most * F.coalesce(F.sum("size").over(before), F.lit(0))
    return sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")), "left").select(
        "doc_id", "size", "source_size", "target", F.least(most * F.col("size"), F.greatest(left, F.lit(0))).cast("long").alias("taken"), "source")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash: four-word shingles, links at four bits or fewer."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of every document, with digests of its piece ids and of the decoded text."""
    coded = encode_pieces(read_table(spark, data_dir, "documents"), piece_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced by linked pseudonyms."""
    found = pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))
    return found.select("doc_id", "text", "n_replaced")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes that occur again, and how much was removed.

    The digest is of the remaining bytes. Where a passage ends inside a character, ``text`` shows U+FFFD for what is left of it.
    """
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def held_out(folds: int) -> Column:
    """True for the documents that models must not learn from: a checksum of the id picks one fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text; one document in four is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(~held_out(4)))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under an n-gram model; one document in seven is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, ~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of 0.93 or more; the first of each is kept."""
    found = linked_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the piece model, and whether it exceeds a context of 4096."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), piece_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
