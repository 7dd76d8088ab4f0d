"""Mixes documents so that each source fills a wanted share of the words.

Entropy balancing looks for document rates closest to 1 (in relative entropy,
weighted by words) that meet one word total per source. The dual of that
problem has one multiplier per source, and the rates are exponentials of them.
Newton steps solve the dual on word totals summed over all documents. Rates are
then rounded into whole copies so that each source keeps its total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import written

NEWTON_STEPS = 100
#: Documents of a source are rounded in this many slices of every size class.
SLICES = 64
#: Rounds in which each source gains or loses one copy to come nearer to its target.
CORRECTIONS = 6


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` from a table of sources and their sizes.

    Sources take the weights in turn, by code point with null last. Targets
    add up to all words. None is above ``max_copies`` times its source's size;
    what is above goes to the other sources by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double")
    limits = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    # Sources reach their limits in this order as the share of a unit of weight grows.
    ordered = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words, weights_left = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    share = (words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        weights_left - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shares = limits.withColumn("share", share).withColumn("full", F.col("limit") <= F.col("share") * F.col("weight"))
    last_share = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "share"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(last_share["share"] * F.col("weight"))
    return shares.select("source", "source_size", target.alias("target"))


def balanced_rate(size: Column, target: Column) -> Column:
    """exp(m) for the multiplier m that minimises the dual ``size * exp(m) - target * m``, by Newton steps."""
    step = lambda m, _: m - 1 + target / (size * F.exp(m))
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), F.exp(multiplier)).otherwise(0.0)


def _rounded(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """Whole copies whose running sum follows the rates, over documents of a source from short to long."""
    part = ["source", "class", "slice"]
    kept = sized.withColumn("class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
    kept = kept.withColumn("slice", F.pmod("order", F.lit(SLICES)).cast("int"))
    counts = kept.groupBy(part).count()
    earlier = Window.partitionBy("source").orderBy("class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(part).orderBy("order", "size", "id"))
    placed = kept.withColumn("place", place)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"o.{c}")) for c in part]
    placed = placed.alias("p").join(offsets.alias("o"), same).select("p.*", (F.col("place") + F.col("offset")).alias("rank"))
    joined = placed.alias("p").join(F.broadcast(rates).alias("r"), F.col("p.source").eqNullSafe(F.col("r.source")))
    upto = lambda n: F.floor(n * F.col("rate") + 0.5)
    copies = F.when(F.col("size") > 0, upto(F.col("rank")) - upto(F.col("rank") - 1)).otherwise(0)
    return joined.select("id", "p.source", "size", "source_size", "target", "rank", copies.alias("copies"))


def _corrected(mixed: DataFrame, max_copies: int) -> DataFrame:
    """Per source, one copy more or less of the document whose size is nearest to what is missing."""
    missing = F.first("target") - F.sum(F.col("size") * F.col("copies"))
    gaps = mixed.groupBy("source").agg(missing.alias("missing"))
    same = F.col("m.source").eqNullSafe(F.col("g.source"))
    step = F.signum("missing").cast("bigint")
    rest = F.abs(F.col("missing") - step * F.col("size"))
    allowed = (F.col("copies") + step).between(0, max_copies) & (F.col("size") > 0) & (rest < F.abs("missing"))
    chosen = (
        mixed.alias("m").join(F.broadcast(gaps).alias("g"), same).where(allowed)
        .groupBy("m.source").agg(F.min_by(F.struct("rank", step.alias("step")), F.struct(rest, "rank")).alias("fix"))
    )
    same = F.col("m.source").eqNullSafe(F.col("g.source")) & (F.col("m.rank") == F.col("g.fix.rank"))
    copies = F.col("copies") + F.coalesce("g.fix.step", F.lit(0))
    columns = [F.col(f"m.{c}") for c in mixed.columns if c != "copies"]
    return mixed.alias("m").join(F.broadcast(chosen).alias("g"), same, "left").select(*columns, copies.alias("copies"))


def mixed_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    max_copies: int = 3,
) -> DataFrame:
    """One row per document: id, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    The mix has as many words as ``docs``. ``target`` is the word total wanted
    from the document's source, ``copies`` says how often the mix holds the
    document (0 to ``max_copies``), and ``taken`` is copies times size. The
    same rows always give the same mix.

    A null source is a source like others, last in order. Null and empty texts
    have size 0 and no copies. Repeated rows are mixed one by one; rows with a
    null id are kept. An empty table gives an empty mix. Other columns play no
    part. There must be few enough sources to list them in one task.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(id_col).alias("order"),
    )
    sized = written(sized, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_copies)
    rate = F.least(balanced_rate(F.col("source_size"), F.col("target")), F.lit(float(max_copies)))
    mixed = written(_rounded(sized, targets.withColumn("rate", rate)), "mix")
    for _ in range(CORRECTIONS):
        mixed = written(_corrected(mixed, max_copies), "mix")
    taken = F.col("copies") * F.col("size")
    return mixed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", taken.alias("taken"))
