"""Links near-duplicate vectors by counting collisions of one-dimensional projections.

Every table of projections cuts space into cells by a few projections and sorts
a cell by one more. Two vectors collide in a table if they share the cell and
one lies in the window around the other. Similar vectors collide in many
tables, others in hardly any. A pair is compared once, in the table in which it
reaches the count that similar pairs reach with a chance of RECALL.

Equal vectors are one node, and links are counted where they are found, so a
group of similar vectors gives a row per vector and not one per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.tables import written

RECALL = 0.9999
MIN_COLLISIONS = 3
#: Width of a cell and half a window, in distances of the least similar linked pair.
CELL_WIDTH, HALF_WINDOW = 5.0, 2.5
#: Vectors compared in one group; larger cells are split into pairs of blocks.
GROUP_ROWS = 3000
#: A cut by one projection leaves about this share of vectors in the fullest cell.
FULLEST_SHARE = 0.4
SEED = 7


def tables_needed(cuts: int) -> int:
    """Tables in which similar pairs collide MIN_COLLISIONS times with a chance of RECALL."""
    # A normal difference with deviation 1 parts two points in a cell of width w with chance E|d| / w.
    p = (1 - math.sqrt(2 / math.pi) / CELL_WIDTH) ** cuts * math.erf(HALF_WINDOW / math.sqrt(2))
    tables = MIN_COLLISIONS
    while sum(math.comb(tables, i) * p**i * (1 - p) ** (tables - i) for i in range(MIN_COLLISIONS)) > 1 - RECALL:
        tables += 1
    return tables


def projections(dimensions: int, tables: int, cuts: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for all tables, in units of the largest distance of a linked pair, and cell offsets."""
    random = np.random.default_rng([SEED, dimensions])
    directions = random.standard_normal((dimensions, tables * (cuts + 1))) / math.sqrt(2 - 2 * min_cosine)
    return directions, random.uniform(0, CELL_WIDTH, tables * cuts)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_cells(nodes: DataFrame, tables: int, cuts: int, min_cosine: float) -> DataFrame:
    """``nodes`` with the number of their cell in each table."""

    def cells(batches):
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                directions, offsets = projections(int(size), tables, cuts, min_cosine)
                places = unit_rows(part.column("vector")) @ directions[:, : tables * cuts]
                places = np.floor((places + offsets) / CELL_WIDTH).astype(np.int64).reshape(-1, tables, cuts)
                keys = np.full(places.shape[:2], size)
                for cut in range(cuts):
                    keys = keys * 1_000_003 + places[:, :, cut]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*part.schema.names, "cells"]
                )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(cells, f"{schema}, cells array<bigint>")


def _compared(group: pa.Table, tables: int, cuts: int, min_cosine: float) -> pa.Table:
    """Links of one cell: per node the copies linked to it, and a node that its component here has."""
    names = ["node", "links", "root"]
    empty = pa.table([pa.array([], pa.int64())] * 3, names)
    if group.num_rows < 2:
        return empty
    table = group.column("table")[0].as_py()
    unit = unit_rows(group.column("vector"))
    directions, _ = projections(unit.shape[1], tables, cuts, min_cosine)
    places = unit @ directions[:, tables * cuts :]
    order = np.argsort(places[:, table], kind="stable")
    unit, places = unit[order], places[order]
    cells = np.array(group.column("cells").to_pylist())[order]
    nodes, copies, block = (group.column(c).to_numpy()[order] for c in ("node", "copies", "block"))
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    ends = np.searchsorted(places[:, table], places[:, table] + HALF_WINDOW, side="right")
    links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    found = []
    for start in range(0, len(nodes), 256):
        rows = np.arange(start, min(start + 256, len(nodes)))
        widths = ends[rows] - rows - 1
        a = np.repeat(rows, widths)
        b = np.arange(len(a)) - np.repeat(np.cumsum(widths) - widths, widths) + a + 1
        if low != high:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        # The pair belongs to the table in which its count is reached.
        count = np.ones(len(a), np.int64)
        for earlier in range(table):
            near = np.abs(places[a, earlier] - places[b, earlier]) <= HALF_WINDOW
            count += near & (cells[a, earlier] == cells[b, earlier])
        a, b = a[count == MIN_COLLISIONS], b[count == MIN_COLLISIONS]
        similar = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
        a, b = a[similar], b[similar]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        found.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    while True:  # the least label spreads along the links
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            break
    own = np.flatnonzero(links)
    return pa.table([pa.array(nodes[own]), pa.array(links[own]), pa.array(nodes[label[own]])], names)


def linked_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels and a cosine of at least ``min_cosine`` link.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the vector that has it.

    A vector links with nothing if it or its label is null, if it is empty or
    all zero, or if it holds null or non-finite components; so do vectors of
    different sizes. Repeated rows are vectors of their own. Rows with a null
    id are kept and never ``kept`` in the result. Other columns play no part.
    """
    vector, label = F.col(vector_col), F.col(label_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = label.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"), label.alias("label"),
        F.when(usable, F.xxhash64(label, vector)).alias("node"), F.when(usable, vector).alias("vector"),
    )
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"),
        F.min("id").alias("id"), F.count("*").alias("copies"),
    )
    nodes = written(nodes, "vectors")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    cuts = max(2, math.ceil(math.log(largest / GROUP_ROWS) / -math.log(FULLEST_SHARE)))
    tables = tables_needed(cuts)
    placed = written(_with_cells(nodes.drop("id"), tables, cuts, min_cosine), "cells")

    cells = placed.select("*", F.posexplode("cells").alias("table", "cell"))
    key = ["label", "table", "cell"]
    full = cells.groupBy(key).count().where(F.col("count") > GROUP_ROWS)
    blocks = full.select(*key, F.ceil(2 * F.col("count") / GROUP_ROWS).cast("int").alias("blocks"))
    split = cells.join(blocks, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("block", F.pmod("node", F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    split = split.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = split.groupBy(*key, "low", "high").applyInArrow(
        lambda group: _compared(group, tables, cuts, min_cosine), "node bigint, links bigint, root bigint"
    )
    found = written(found, "links")
    components = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.select("node", "id", "copies").join(links, "node", "left").join(components, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    known = joined.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = rows.select("id", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
