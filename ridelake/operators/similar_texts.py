"""Finds the texts with the smallest edit distance to given ones, without comparing all pairs.

Texts to find are cut into short pieces. A change spoils at most one piece, so
of any ``k + 1`` pieces of a text within ``k`` changes, one is left whole. The
rarest pieces serve as keys, as common beginnings and endings tell nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir

PIECE = 3


def _pieces(texts: DataFrame) -> DataFrame:
    """Columns ``text, piece, at, rank``: each text's pieces with their places, the rarest first."""
    starts = F.sequence(F.lit(0), F.floor(F.length("text") / PIECE).cast("int") - 1)
    cut = texts.where(F.length("text") >= PIECE).select("text", F.explode(starts).alias("i")).select(
        "text", (F.col("i") * PIECE + 1).alias("at"), F.substring("text", F.col("i") * PIECE + 1, F.lit(PIECE)).alias("piece")
    )
    uses = cut.groupBy("piece").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("text").orderBy("uses", "at")
    return cut.join(uses, "piece").select("text", "piece", "at", F.row_number().over(rarest).alias("rank"))


def _candidates(asked: DataFrame, texts: DataFrame, pieces: DataFrame, changes: int) -> DataFrame:
    """Pairs ``asked, text`` that hold every pair within ``changes`` changes."""
    places = F.sequence(F.lit(1), F.greatest(F.length("asked") - PIECE + 1, F.lit(1)))
    parts = asked.select("asked", F.explode(places).alias("place")).select(
        "asked", "place", F.substring("asked", F.col("place"), F.lit(PIECE)).alias("piece")
    )
    shared = parts.join(pieces.where(F.col("rank") <= changes + 1), "piece").where(F.abs(F.col("place") - F.col("at")) <= changes)
    # Texts with too few pieces are found by their length.
    short = texts.where(F.length("text") < PIECE * (changes + 1)).select("text", F.length("text").alias("size"))
    last = F.least(F.length("asked") + changes, F.lit(PIECE * (changes + 1)))
    first = F.greatest(F.length("asked") - changes, F.lit(0))
    sizes = asked.where(first <= last).select("asked", F.explode(F.sequence(first, last)).alias("size"))
    return shared.select("asked", "text").union(sizes.join(short, "size").select("asked", "text")).distinct()


def nearest_texts(asked: DataFrame, texts: DataFrame) -> DataFrame:
    """Columns ``asked, text, distance``: for each asked text all ``texts`` with the fewest changes to it.

    Both inputs have one column of distinct texts. A change inserts, deletes or
    replaces one code point. The search allows two changes first and then twice
    as many each time, only for what has found nothing yet. Nulls take no part;
    without ``texts`` there are no rows.
    """
    ensure_checkpoint_dir(asked.sparkSession)
    left = asked.toDF("asked").where("asked IS NOT NULL").checkpoint(eager=True)
    texts = texts.toDF("text").where("text IS NOT NULL").checkpoint(eager=True)
    pieces = _pieces(texts).checkpoint(eager=True)
    found = left.select("asked", F.lit("").alias("text"), F.lit(0).alias("distance")).limit(0)
    changes = 2
    while not texts.isEmpty() and not left.isEmpty():
        distance = F.levenshtein("asked", "text", changes)
        pairs = _candidates(left, texts, pieces, changes).select("asked", "text", distance.alias("distance"))
        nearest = F.min("distance").over(Window.partitionBy("asked"))
        hits = pairs.where("distance >= 0").withColumn("nearest", nearest).where("distance = nearest").drop("nearest")
        hits = hits.checkpoint(eager=True)
        found = found.union(hits)
        left = left.join(hits, "asked", "left_anti").checkpoint(eager=True)
        changes *= 2
    return found
