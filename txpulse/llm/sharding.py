"""Cuts a corpus into shards of equal bytes whose rows have similar metadata.

A k-d tree splits the rows: every node is cut at the weighted median of the
dimension in which its rows spread widest, until its leaves, the shards, reach
the target size.  A reader that filters by one of the dimensions then needs few
shards.

No node's rows are sorted.  A row's place in its node is a number of three
digits: its cell along the dimension, then a hash of its group, then a hash of
the row.  Bytes are added up digit by digit until the median is found, so a
value that many rows share is cut between groups, and a group only where it lies
across the median.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse.session import ensure_checkpoint_dir

#: Bits of each digit of a place.
DIGIT = 12

#: Runs of rows that are numbered side by side, over all shards.
RUNS = 1 << 15


@dataclass
class Split:
    """A node and its cut: rows up to ``cut`` stay in ``node``, the others go ``step`` shards up."""

    node: int
    step: int
    dimension: int
    low: float
    high: float
    cut: int = 0


SPLIT_COLUMNS = "at int, step int, dimension int, low double, high double, cut long"


def text_position(text: Column) -> Column:
    """A text as a number that orders like its first six bytes; 0 for null and empty texts."""
    digits = F.rpad(F.hex(F.substring(text.cast("string").cast("binary"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("double"), F.lit(0.0))


def _beside_splits(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """Rows with their node's split, and ``place`` in it; null where the node has none.
    There are fewer splits than shards, so they are broadcast."""
    table = rows.sparkSession.createDataFrame([astuple(s) for s in splits], SPLIT_COLUMNS)
    cells = 1 << DIGIT
    value = F.get("values", F.col("dimension"))
    cell = F.when(F.col("high") > F.col("low"), F.least(F.lit(cells - 1), F.floor(
        (value - F.col("low")) / (F.col("high") - F.col("low")) * cells))).otherwise(0)
    return rows.join(F.broadcast(table), F.col("node") == F.col("at"), "left").withColumn(
        "place", F.shiftleft(cell.cast("long"), 2 * DIGIT) + F.col("hashes"))


def _descend(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """Rows moved to the child nodes."""
    up = F.when(F.col("place") > F.col("cut"), F.col("step")).otherwise(0)
    columns = rows.columns
    return _beside_splits(rows, splits).withColumn("node", F.col("node") + up).select(*columns)


def _cut_at_medians(rows: DataFrame, splits: list[Split], goals: dict[int, float]) -> None:
    """Set every split's cut so that about ``goals`` bytes of its node stay below it."""
    before = {s.node: 0 for s in splits}
    for shift in (2 * DIGIT, DIGIT, 0):
        # The digits found so far are in ``cut``; only rows that share them matter now.
        digit = F.shiftright("place", shift)
        found = (_beside_splits(rows, splits).where(F.shiftright("place", shift + DIGIT) == F.col("cut"))
                 .groupBy("node", digit.alias("digit")).agg(F.sum("size").alias("size")))
        goal = rows.sparkSession.createDataFrame([(n, float(goals[n] - before[n])) for n in before], "node int, goal double")
        order = Window.partitionBy("node").orderBy("digit")
        found = (found.withColumn("upto", F.sum("size").over(order)).join(F.broadcast(goal), "node")
                 .withColumn("last", F.max("digit").over(Window.partitionBy("node")))
                 .where((F.col("upto") >= F.col("goal")) | (F.col("digit") == F.col("last")))
                 .groupBy("node").agg(F.min(F.struct("digit", "upto", "size")).alias("hit")))
        hits = {r["node"]: r["hit"] for r in found.collect()}
        for split in splits:
            hit = hits[split.node]
            split.cut = hit["digit"]
            without = hit["upto"] - hit["size"]
            if shift == 0 and goals[split.node] - before[split.node] - without < hit["size"] / 2:
                split.cut -= 1  # leaving the last rows out comes closer to the goal
            before[split.node] += without


def grow_tree(rows: DataFrame, shards: int, dimensions: int) -> list[list[Split]]:
    """The splits of every level of the tree.

    rows: ``node`` (0), ``size``, ``values`` (one for each dimension) and ``hashes``.
    """
    levels, leaves, whole = [], {0: shards}, None
    while any(n > 1 for n in leaves.values()):
        spans = [f(F.get("values", F.lit(i))).alias(f"{name}{i}") for i in range(dimensions)
                 for name, f in (("low", F.min), ("high", F.max))]
        nodes = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *spans).collect()}
        whole = whole or nodes.get(0)
        splits, goals, children = [], {}, {}
        for node, count in leaves.items():
            if count == 1 or node not in nodes:
                continue
            row, half = nodes[node], count // 2
            width = [(row[f"high{i}"] - row[f"low{i}"]) / ((whole[f"high{i}"] - whole[f"low{i}"]) or 1.0)
                     for i in range(dimensions)]
            widest = width.index(max(width))
            splits.append(Split(node, half, widest, row[f"low{widest}"], row[f"high{widest}"]))
            goals[node] = row["size"] * half / count
            children |= {node: half, node + half: count - half}
        if not splits:
            break
        _cut_at_medians(rows, splits, goals)
        levels.append(splits)
        rows, leaves = _descend(rows, splits), children
    return levels


def _numbered(rows: DataFrame, shards: int, order: list[Column]) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0: runs of rows are counted first, then numbered on their own."""
    runs = math.ceil(RUNS / shards)
    rows = rows.withColumn("__run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    counts = rows.groupBy("shard", "__run").agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__run", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("shard", "__run").orderBy(*order)) - 1
    return (rows.withColumn("__place", place).join(F.broadcast(starts), ["shard", "__run"])
            .withColumn("slot", F.col("__start") + F.col("__place")).drop("__run", "__place", "__start"))


def shard_by_metadata(rows: DataFrame, dimensions: dict[str, Column], size: Column, row_id: str = "doc_id",
                      group: Column | None = None, target_bytes: int = 1 << 30, shards: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its gapless number within the shard from
    0; columns of these names, in any case, are replaced.

    dimensions: numbers to cut along (see :func:`text_position`), a null counting
    as 0.  size: bytes of a row.  group: rows equal in it stay together except
    across a cut.  shards: how many there are; by default as many as ``target_bytes`` asks for.
    Rows equal in both id and group are never parted, and their order is arbitrary.
    An empty table stays empty; with fewer rows than shards some shards are empty.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    group = F.col(row_id) if group is None else group
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]

    def step(*of: Column) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(1 << DIGIT))

    values = F.array(*[F.coalesce(d.cast("double"), F.lit(0.0)) for d in dimensions.values()])
    marks = [F.lit(0).alias("node"), size.cast("long").alias("size"), values.alias("values"),
             (F.shiftleft(step(group), DIGIT) + step(F.col(row_id), group, F.lit(1))).alias("hashes")]
    slim = rows.select(*marks).checkpoint()
    if shards is None:
        shards = max(1, math.ceil((slim.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), group.alias("group"), *marks)
    for splits in grow_tree(slim, shards, len(dimensions)):
        placed = _descend(placed, splits)
    numbered = _numbered(placed.withColumnRenamed("node", "shard"), shards, [F.col(f"row.`{row_id}`"), F.col("group")])
    return numbered.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard as one file under ``path/shard=<n>``, its rows in the order of their slots."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
