"""Each corpus operator applied to the whole of its stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm import (decontaminate, embedding_dedup, fill_middle, language, licenses, mixing,
                           ngram_join, personal_data, quality, secret_scan, token_files, toxicity,
                           whitening)
from zonepulse.llm.labelled import held_out
from zonepulse.llm.tables import read_corpus_table
from zonepulse.workspace import new_folder

MIX_WEIGHTS = (5, 2, 1)
END_ID = 2


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Vectors of cosine 0.95 or more, grouped by reachability."""
    return embedding_dedup.near_duplicates(
        read_corpus_table(spark, base, "embeddings", "vec_id", "embedding"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    docs = read_corpus_table(spark, base, "documents", "doc_id", "source", "text")
    return mixing.words_taken(*mixing.mix(docs, MIX_WEIGHTS)) \
        .select("doc_id", "size", "source_size", "target", "taken", "source")


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(read_corpus_table(spark, base, "documents", "doc_id", "text"),
                                  path, word_tokenizer(), END_ID, words_apart=True)
    return token_files.read_token_files(spark, path) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs = read_corpus_table(spark, base, "documents", "doc_id", "text")
    labels = read_corpus_table(spark, base, "labels", "doc_id", "quality")
    held = held_out(5, 0)
    model = quality.quality_model(docs, labels.where(~held))
    return quality.score_quality(docs, model) \
        .select("doc_id", held.alias("held_out"), "score", "predicted")


def similar_texts(spark: SparkSession, base: str) -> DataFrame:
    """Documents that share 85 % of their four-word n-grams, grouped by reachability."""
    return ngram_join.near_duplicates(
        read_corpus_table(spark, base, "documents", "doc_id", "text"), size=4, percent=85)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs = read_corpus_table(spark, base, "documents", "doc_id", "text")
    labels = read_corpus_table(spark, base, "labels", "doc_id", "toxic")
    held = held_out(4, 2)
    model = toxicity.toxicity_model(docs, labels.where(~held))
    return toxicity.score_toxicity(docs, model) \
        .select("doc_id", held.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_corpus_table(spark, base, "documents", "doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.entity_field(docs))
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.joined_spans("found"), 256).alias("base_sha256"),
                        personal_data.joined_spans("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items inside documents, with the edits between them."""
    return decontaminate.find_leaks(read_corpus_table(spark, base, "documents", "doc_id", "text"),
                                    read_corpus_table(spark, base, "benchmark", "item_id", "text"))


def license_findings(spark: SparkSession, base: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licenses.find_licenses(read_corpus_table(spark, base, "documents", "doc_id", "text"),
                                  licenses.known_licenses(spark))


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Key-like strings in documents, and which of them are secrets.

    The stored tables have no labelled findings, so values of known form are the labels.
    """
    docs = read_corpus_table(spark, base, "documents", "doc_id", "text", "source")
    labelled = secret_scan.labels_by_format(secret_scan.candidates(docs))
    return secret_scan.scan_secrets(docs, secret_scan.fit_forest(labelled))


def fill_in_middle_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by its digest, and the text rebuilt from it."""
    example = F.col("example")
    return fill_middle.fill_in_middle(
        read_corpus_table(spark, base, "documents", "doc_id", "text")).select(
        "doc_id", example["units"].alias("n"), example["form"].alias("form"),
        example["prefix_chars"].alias("prefix_chars"), example["middle_chars"].alias("middle_chars"),
        F.sha2(example["output"], 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(example), 256).alias("restored_sha256"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = read_corpus_table(spark, base, "documents", "doc_id", "text", "lang")
    held = held_out(4, 2)
    return language.predict_language(docs, language.language_model(docs.where(~held))) \
        .select("doc_id", held.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector on the 16 strongest components; a deviation beyond 64 bits is null."""
    vectors = read_corpus_table(spark, base, "embeddings", "vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, model).select(
        "vec_id", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())) if model else F.array()
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"),
        F.lit(model.count if model else None).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").cast("double").alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))
