"""Secrets in texts: candidates by pattern, false alarms removed by a forest.

A candidate is a long run of key characters with a digit in it. A random
forest, trained on labelled findings, tells secrets from other such runs by
length, changes between kinds of characters, how much of it is common words,
the path of the document and the words next to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
CONTEXT = 40
SAMPLE_ROWS = 20_000
THRESHOLD = 0.5
# Words and word parts that made-up or public values consist of.
COMMON = ("example|sample|test|dummy|your|here|change|user|name|default|public|version|http|www|"
          "the|and|ing|ion|ent|ver|ber|que|ation|est|ere|her|ter|con|com|der|ein|sch")
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|auth|credential|api.?key|private.?key|access.?key)"
HARMLESS_WORDS = r"(?i)(sha|md5|digest|hash|commit|checksum|revision|uuid|order|card|invoice|isbn)"
TEST_PATHS = r"(?i)(test|example|sample|fixture|docs?/|mock)"


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, ``place`` (its number in the text),
    ``candidate``, ``before``, ``after`` (the text next to it) and ``path``.

    Whole texts are searched; null and empty texts have none.
    """
    text = F.col("text")
    return (docs.select("doc_id", "text", F.col(path).alias("path")).where(text.rlike(CANDIDATE))
            .withColumn("found", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
            .withColumn("between", F.transform(F.split("text", CANDIDATE, -1), lambda t: F.struct(
                F.right(t, F.lit(CONTEXT)).alias("end"), F.left(t, F.lit(CONTEXT)).alias("start"))))
            .select("doc_id", "path", "between", F.posexplode("found").alias("place", "candidate"))
            .select("doc_id", "place", "candidate",
                    F.get("between", F.col("place"))["end"].alias("before"),
                    F.get("between", F.col("place") + 1)["start"].alias("after"), "path"))


# Formats of issued keys: hexadecimal tokens and keys with the issuer's prefix.
KEY_FORMATS = (r"^([0-9a-f]{40}|[0-9A-F]{40}|[0-9a-f]{64}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}"
               r"|sk_live_[A-Za-z0-9]{24,}|xox[abp]-[A-Za-z0-9-]{20,}|eyJ[A-Za-z0-9_-]{20,})$")
# What stands in for a key, and numbers.
NO_KEY_FORMATS = r"(?i)^[0-9]+$|example|sample|dummy|your|changeme|placeholder|0123456789|x{6}"


def labels_by_format(findings: DataFrame) -> DataFrame:
    """Add ``is_secret`` where the value alone tells: 1 for known key formats, 0 for placeholders
    and plain numbers. Digests look like keys, so those that the text calls one stay
    unlabelled (null), as does everything else.

    For corpora without labelled findings. The forest then learns what surrounds the
    known ones, and judges the rest by it.
    """
    value = F.col("candidate")
    return findings.withColumn(
        "is_secret", F.when(value.rlike(NO_KEY_FORMATS), 0)
        .when(value.rlike(KEY_FORMATS) & ~F.col("before").rlike(HARMLESS_WORDS), 1).cast("int"))


def _features() -> dict[str, Column]:
    value = F.coalesce("candidate", F.lit(""))
    size = F.greatest(F.length(value), F.lit(1))
    rest = F.regexp_replace(F.lower(value), COMMON, "")

    def says(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    return {
        "f_length": F.length(value).cast("double"),
        "f_changes": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / size,
        "f_digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "f_distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "f_words": 1 - F.length(rest) / size,
        "f_test_path": says("path", TEST_PATHS),
        "f_secret_word": says("before", SECRET_WORDS),
        "f_harmless_word": says("before", HARMLESS_WORDS),
        "f_assigned": says("before", r"[=:]\s*[\"']?$"),
        "f_quoted": says("after", r"^[\"']"),
    }


def fit_forest(findings: DataFrame, rows: int = SAMPLE_ROWS) -> PipelineModel | None:
    """Train on labelled findings: the columns of ``candidates`` and ``is_secret`` (0 or 1).

    Uses at most ``rows`` of them, the smallest hashes; null labels are left
    out. None if no finding is labelled.
    """
    sample = findings.where("is_secret is not null").withColumn("draw", F.xxhash64("candidate", "before")) \
        .orderBy("draw", "candidate", "before", "after").limit(rows) \
        .select(F.col("is_secret").cast("double").alias("label"), *(
            c.alias(n) for n, c in _features().items()))
    if sample.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=3, labelCol="label",
                                    featuresCol="f_all", probabilityCol="f_shares",
                                    rawPredictionCol="f_votes", predictionCol="f_class")
    return Pipeline(stages=[VectorAssembler(inputCols=list(_features()), outputCol="f_all"),
                            forest]).fit(sample)


def scan_secrets(docs: DataFrame, forest: PipelineModel | None, path: str = "source",
                 threshold: float = THRESHOLD) -> DataFrame:
    """All candidates of the texts with ``score`` and ``is_secret``.

    ``score`` is the share of the forest's vote for a secret, ``is_secret`` is
    true from ``threshold``; both are null without a forest. Repeated documents give repeated rows.
    """
    found = candidates(docs, path)
    if forest is None:
        return found.withColumns({"score": F.lit(None).cast("double"),
                                  "is_secret": F.lit(None).cast("boolean")})
    votes = vector_to_array("f_shares")
    score = F.when(F.size(votes) > 1, F.get(votes, F.lit(1))).otherwise(0.0)
    return forest.transform(found.withColumns(_features())) \
        .select(*found.columns, score.alias("score")) \
        .withColumn("is_secret", F.col("score") >= threshold)
