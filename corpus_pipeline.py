"""Prepare a text corpus for training, stage by stage.

Toxic documents go; of each group of near-duplicates one document stays;
documents with benchmark items go; the sources are mixed to their weights; the
result is written as token files. Each stage takes the documents that the one
before it wrote.

    from corpus_pipeline import run
    run(spark, "/data/corpus").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm import decontaminate, mixing, ngram_join, token_files, toxicity
from zonepulse.llm.labelled import score_column
from zonepulse.llm.queries import END_ID, MIX_WEIGHTS, word_tokenizer
from zonepulse.llm.tables import read_corpus_table, written
from zonepulse.workspace import new_folder

# From this probability on a document is rejected; higher than for reports, to keep clean ones.
TOXIC = 0.5
# Long blocks keep most documents whole.
BLOCK_WORDS = 1024


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, does not find toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels", "doc_id", "toxic")
    return docs.where(score_column(toxicity.toxicity_model(docs, labels).score) < TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the smallest ``doc_id``, of each group of near-duplicates."""
    repeats = ngram_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares; a document used twice has two rows."""
    _, pieces = mixing.mix(docs, MIX_WEIGHTS, block_words=BLOCK_WORDS)
    return mixing.mixed_documents(docs, pieces)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return where each document starts in them."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, path, word_tokenizer(), END_ID, words_apart=True)
    return token_files.read_token_files(spark, path) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
