"""The text operators applied to the tables of a folder.

Each job takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet``
per table, and returns a DataFrame over all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm import (
    exact_copies, licenses, mixing, quality_rules, repeated_spans, similar_sets, suffix_tree, toxicity,
    word_pieces)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(row_id: str, folds: int) -> Column:
    """A stable fold of each id, from the checksum of its decimal text."""
    return F.crc32(F.col(row_id).cast("string")) % folds


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.greatest(F.coalesce(F.array_max("licenses.confidence"), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 0.8).otherwise(0.0)).alias("score"), "licenses")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_copies.find_copies(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    documents = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, root, "labels"), _fold("id", 4) != 2)
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents = _table(spark, root, "documents")
    model = quality_rules.fit_quality(documents, _table(spark, root, "labels"))
    return quality_rules.judge_quality(documents, model)


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; a tenth of the ids is held out of training."""
    scored = suffix_tree.score_texts(_table(spark, root, "documents"), _fold("id", 10) != 0)
    return scored.select("doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.similar_groups(_table(spark, root, "documents"), words=3, percent=90)


def document_attributes() -> dict[str, Column]:
    """What the mixture balances: source, language, and the kind of text as topic."""
    text = F.coalesce("text", F.lit(""))
    topic = (F.when(text.contains(" | "), "table").when(text.rlike(r"(?i)licen[cs]e"), "legal")
             .when(F.length(text) < 500, "note").otherwise("prose"))
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Weight, sampling probability and draw of every document."""
    return mixing.mix_sources(_table(spark, root, "documents"), document_attributes())


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding restores its text.

    ``TOKENIZER_DIR`` names the folder of the vocabulary file.
    """
    vocabulary = default_vocabulary()
    encoded = word_pieces.encode_texts(_table(spark, root, "documents"), vocabulary)
    return (word_pieces.decode_pieces(encoded, vocabulary)
            .withColumn("restored", F.crc32(F.col("text").cast("binary")) == F.col("checksum")).drop("text"))


def default_vocabulary() -> word_pieces.Vocabulary:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return word_pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed."""
    return repeated_spans.remove_repeats(_table(spark, root, "documents")).drop("kept")
