"""Corpus jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

They run the operators on whole tables and sum their results up per document,
with digests in place of lists, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import is_contaminated, with_benchmark_matches
from ridelake.llm.ngram_join import near_duplicates
from ridelake.llm.personal_data import KINDS as PERSONAL_KINDS
from ridelake.llm.personal_data import with_personal_data
from ridelake.llm.quality import with_quality
from ridelake.llm.secret_scan import with_secrets
from ridelake.llm.source_mix import mixed_sources
from ridelake.llm.suffix_tree_model import text_scores
from ridelake.llm.text_outliers import judged_texts
from ridelake.llm.toxicity import with_toxicity
from ridelake.llm.url_filter import judged_urls
from ridelake.llm.vector_links import linked_vectors

#: Scores from which a text is predicted to have a label.
PREDICTED_FROM = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == fold


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.concat_ws(",", parts)


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _count(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, kind)).cast("bigint").alias(f"n_{kind}")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words are in benchmark passages and which items they are from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, table(spark, tables_dir, "benchmark"), "found").select("doc_id", "found")
    items = F.col("found.items")
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"),
        "found.spans",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain kinds, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found, base = with_secrets(docs, "found").select("doc_id", "found"), ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(_count(F.col("found"), kind) for kind in base),
        F.sha2(joined_spans(of_kinds(F.col("found"), *base)), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict", "log_ratio")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 chances of every document under word frequencies and a suffix tree of six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    scores = text_scores(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return linked_vectors(table(spark, tables_dir, "embeddings"))


def _predicted(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= PREDICTED_FROM).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is left out of training."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 5, 0)
    return _predicted(with_quality(docs, labels.where(~held_out), "score"), held_out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is left out of training."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    return _predicted(with_toxicity(docs, labels.where(~held_out), "score"), held_out)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the strict kinds, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found, base = with_personal_data(docs, "found"), PERSONAL_KINDS[:4]
    return found.select(
        "doc_id",
        *(_count(F.col("found"), kind) for kind in base),
        F.sha2(joined_spans(of_kinds(F.col("found"), *base)), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
    )


def ngram_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85% of their four-word shingles with others, by connected component."""
    return near_duplicates(table(spark, tables_dir, "documents"), length=4, percent=85)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mixed_sources(table(spark, tables_dir, "documents"))


def document_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep by rules on length and repetition and as no outliers of their language and source."""
    judged = judged_texts(table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")
