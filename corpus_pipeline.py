"""Prepares a training corpus: removes toxic, repeated and contaminated documents, cleans and mixes the rest.

Each stage takes ``(spark, docs, tables_dir)`` and gets all that the stage
before it kept. ``run`` writes every stage's result and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import without_contaminated
from ridelake.llm.jobs import PREDICTED_FROM, table
from ridelake.llm.ngram_join import near_duplicates
from ridelake.llm.secret_scan import redacted
from ridelake.llm.source_mix import mixed_sources
from ridelake.llm.tables import unused_name, written
from ridelake.llm.toxicity import with_toxicity

#: Bytes of texts that Spark hands to a Python worker at once. A worker and its executor both hold a whole batch.
BATCH_BYTES = 4 << 20


def hand_over_little(spark: SparkSession) -> None:
    """Keep batches of texts small for the rest of the session; Spark's own bound is 64 MB."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the bound of a prediction."""
    hand_over_little(spark)
    name = unused_name(docs, "toxicity")
    scored = with_toxicity(docs, table(spark, tables_dir, "labels"), name)
    return scored.where(F.col(name) < PREDICTED_FROM).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every group of near-duplicates (80% of five-word shingles), and all rows without words.

    It is the row with the smallest id; rows without an id come last, and equal
    ids are told apart by their texts' hashes.
    """
    hand_over_little(spark)
    row = unused_name(docs, "row")
    docs = written(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(docs, id_col=row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.col(row))
    ranked = groups.join(docs.select(row, order.alias("order")), row)
    kept = ranked.groupBy("component_id").agg(F.min_by(row, "order").alias(row)).select(row)
    copies = written(groups.select(row).join(kept, row, "left_anti"), "copies")
    return docs.join(copies, row, "left_anti").drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of benchmark items."""
    hand_over_little(spark)
    return without_contaminated(docs, table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and their lengths updated."""
    hand_over_little(spark)
    cleaned = redacted(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mixed_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
