"""Mixes sources to target weights under a token budget.

The leaves of a tree (domain, language, source) hold the documents.  A budget
of tokens flows down from the root: every node gives its children shares in
proportion to their weights; a child that cannot use its share, because its
texts were repeated as often as allowed, leaves the rest to its siblings, and
only what none of them can use goes to the branches further up.  Each leaf then
takes its texts in a seeded order, once around for each epoch, until its budget
is reached.

Texts are not shuffled: a leaf's budget becomes a number of whole epochs and a
threshold on the seeded order, and every document is compared with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse.llm.text import text_key
from txpulse.session import ensure_checkpoint_dir

#: The seeded order is cut into two to this power steps.
STEP_BITS = 12

#: Leaves that may be broadcast (each takes under 200 bytes).
BROADCAST_LEAVES = 200_000


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none
    getting more than its ``capacity``; adds ``granted``.

    Ordered by capacity per weight, the children that are filled up come first;
    the others share what is left by weight.
    """
    order = Window.partitionBy(*parent).orderBy("ratio", "node").rowsBetween(Window.unboundedPreceding, -1)
    rows = children.withColumn("ratio", F.col("capacity") / F.col("weight"))
    rows = rows.withColumns({
        "used": F.coalesce(F.sum("capacity").over(order), F.lit(0.0)),
        "weight_left": F.sum("weight").over(Window.partitionBy(*parent))
        - F.coalesce(F.sum("weight").over(order), F.lit(0.0)),
    })
    full = F.col("capacity") * F.col("weight_left") <= F.col("weight") * (F.col("budget") - F.col("used"))
    rows = rows.withColumn("full", full)
    everyone = Window.partitionBy(*parent)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(everyone)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    return rows.withColumn("granted", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.greatest(F.lit(0.0), left * F.col("weight") / open_weight))).drop(
        "ratio", "used", "weight_left", "full")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, max_epochs: int,
                 weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Token budget of every leaf.

    leaves: the level columns and ``tokens``.  weights: for a level, the weight
    of its values; other values, and levels not named, weigh 1.  A weight of 0
    or less keeps a node out, and what it could have used as well.
    """
    def weight_of(level: str) -> Column:
        given = (weights or {}).get(level, {})
        return F.coalesce(*[F.when(F.col(level) == name, F.lit(float(w))) for name, w in given.items()], F.lit(1.0))

    out = reduce(DataFrame.where, [weight_of(level) > 0 for level in levels], leaves)
    out = out.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    out = out.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above, here = levels[:depth], levels[:depth + 1]
        nodes = out.groupBy(*here).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
        nodes = nodes.withColumns({"weight": weight_of(level), "node": F.col(level)})
        total = F.sum("capacity").over(Window.partitionBy(*above))
        nodes = nodes.withColumn("budget", F.least("budget", total))
        granted = share_budget(nodes, above).select(*here, F.col("granted").alias("budget"))
        out = out.drop("budget").join(granted, here)
    return out.drop("capacity")


def mix_sources(documents: DataFrame, levels: dict[str, Column], budget_share: float = 0.5, max_epochs: int = 4,
                weights: dict[str, dict[str, float]] | None = None, row_id: str = "doc_id", text: str = "text",
                seed: int = 17) -> DataFrame:
    """The documents chosen for the mixture, with ``epochs``, how often each is used (a column of that name, in any case, is replaced).

    levels: the tree's levels from the top, each a name and the column that
    tells a document's node; a null node is called ''.  The budget is
    ``budget_share`` of all tokens, a token being four bytes of text.  Within
    its leaf a document's order follows from a seeded hash of its id and text;
    the last document taken is the one that reaches the leaf's budget.  Null and
    empty texts have no tokens and are never taken.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    names = [f"__{name}" for name in levels]
    tokens = F.ceil(F.coalesce(F.octet_length(F.col(text)), F.lit(0)) / 4).cast("long")
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(row_id), text_key(F.col(text))), 1)
    nodes = {f"__{name}": F.coalesce(column.cast("string"), F.lit("")) for name, column in levels.items()}
    marked = documents.withColumns(nodes | {"__tokens": tokens, "__order": order}).where("__tokens > 0")
    slim = marked.select(*names, F.col("__tokens").alias("tokens"), F.col("__order").alias("order"),
                         F.shiftright("__order", 63 - STEP_BITS).alias("step"))
    by_step = slim.groupBy(*names, "step").agg(F.sum("tokens").alias("tokens")).checkpoint()
    leaves = by_step.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    everything = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, budget_share * everything, max_epochs,
                           {f"__{name}": given for name, given in (weights or {}).items()})
    plan = budgets.select(*names, F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
                          (F.col("budget") % F.col("tokens")).alias("rest")).checkpoint()

    # The last, partial epoch ends inside one step of each leaf; only that step's documents are put in order.
    before = Window.partitionBy(*names).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    last = (by_step.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).join(plan, names)
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
            .select(*names, "step", "before", "rest"))
    up_to_here = Window.partitionBy(*names).orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (slim.join(last, [*names, "step"])
            .withColumn("reached", F.col("before") + F.sum("tokens").over(up_to_here))
            .where(F.col("reached") >= F.col("rest")).groupBy(*names).agg(F.min("order").alias("cut")))
    plan = plan.join(cuts, names, "left").select(*names, F.col("whole").alias("__whole"),
                                                   F.coalesce("cut", F.lit(-1)).alias("__cut"))
    if plan.count() <= BROADCAST_LEAVES:
        plan = F.broadcast(plan)
    epochs = (F.col("__whole") + (F.col("__order") <= F.col("__cut")).cast("long")).cast("int")
    return (marked.join(plan, names).withColumn("epochs", epochs).where("epochs > 0")
            .select(*[c for c in documents.columns if c.lower() != "epochs"], "epochs"))


def text_form(text: Column, long_chars: int = 2000) -> Column:
    """A document's domain by its form: ``long`` from ``long_chars`` characters on, else ``short``."""
    return F.when(F.length(text) >= long_chars, "long").otherwise("short")
