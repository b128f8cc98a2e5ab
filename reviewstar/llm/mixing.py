"""Mixing of sources to target weights under one token budget.

Sources hang in a tree, say domain, language, source. Weights pass the budget
down from the root; no node gets more than its documents can supply. What a
node cannot use goes to its siblings by their weights, and only what all of them
together cannot use goes up and to the siblings of their parent. Every leaf
then takes whole documents from a seeded order, epoch after epoch, until its
budget is reached. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.llm.stages import store


OTHERS = "*"


def word_count(text: Column) -> Column:
    """Words separated by white space, the token measure that needs no vocabulary file."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """``children`` with ``budget``: the parent's ``granted`` tokens shared by ``weight``, none above ``capacity``.

    With the children of a parent sorted by capacity per weight, those up to
    some place are filled and all behind it get the same tokens per weight.
    Running sums give that level for every place; the first that leaves its own
    child unfilled is the right one, and it is the largest from there on.
    """
    order = Window.partitionBy(*parent).orderBy("__ratio", "__node")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("granted") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))) / F.sum("weight").over(onward)
    return (
        children.where("weight > 0 and capacity > 0")
        .withColumn("__ratio", F.col("capacity") / F.col("weight"))
        .withColumn("__level", level)
        .withColumn("__level", F.max(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level"))).over(Window.partitionBy(*parent)))
        .withColumn("budget", F.least(F.col("capacity").cast("double"), F.coalesce(F.col("__level"), F.col("__ratio")) * F.col("weight")))
        .drop("__ratio", "__level")
    )


def _weight(value: Column, weights: dict[str, float]) -> Column:
    """The weight listed for ``value``; others get that of ``OTHERS``, or the smallest above 0, or 1 beside no list."""
    out = F.lit(float(weights.get(OTHERS, min((w for w in weights.values() if w > 0), default=1.0))))
    for name, weight in weights.items():
        out = F.when(value == F.lit("=" + name), F.lit(float(weight))).otherwise(out)
    return out


def mix(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[str, dict[str, float]],
    share: float | None = None,
    tokens: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    epoch_col: str = "epoch",
) -> DataFrame:
    """The chosen documents with all their columns and ``epoch_col`` (from 1; one row per time a document is used).

    ``levels`` names the tree's levels from the top with their SQL expressions, and
    ``weights`` gives the relative weight of values at a level, 0 to leave one
    out. Values that a level does not list, NULL among them, each weigh what it
    lists for ``*``, else as much as its smallest weight above 0; without any
    list all weigh the same. The budget is ``tokens`` words or ``share`` of
    all words in ``docs``. No document is used more than ``max_epochs`` times.

    NULL is a value of its own at every level. A document is taken when its
    first word lies within its leaf's budget, so a leaf exceeds it by less than
    one document; a text without words comes with those around it in the order,
    and a leaf that has no word at all supplies nothing.
    Rows repeating an id within a leaf are taken together. A column already
    named like ``epoch_col`` is replaced. An empty table gives no rows.
    """
    names = [f"__{name}" for name in levels]
    keyed = docs.drop(epoch_col).withColumns({
        n: F.coalesce(F.concat(F.lit("="), F.expr(value).cast("string")), F.lit("-")) for n, value in zip(names, levels.values())
    })
    base = store(keyed.select(F.col(id_col).alias("__id"), *names, word_count(F.col(text_col)).alias("__tokens")))
    leaves = base.groupBy(*names).agg(F.sum("__tokens").alias("__supply"))

    total = leaves.agg(F.sum("__supply").alias("__all")).select(
        F.lit(float(tokens)).alias("granted") if tokens is not None else (F.col("__all") * F.lit(share)).alias("granted")
    )
    granted, above = total.withColumn("__root", F.lit(0)), ["__root"]
    for depth, (level, name) in enumerate(zip(levels, names), start=1):
        children = (
            leaves.withColumn("__root", F.lit(0)).groupBy("__root", *names[:depth])
            .agg((F.sum("__supply") * F.lit(max_epochs)).alias("capacity"))
            .withColumns({"weight": _weight(F.col(name), weights.get(level, {})), "__node": F.col(name)})
        )
        shared = share_out(children.join(granted, above), above)
        above = ["__root", *names[:depth]]
        granted = shared.select(*above, F.col("budget").alias("granted"))

    # Whole epochs first; the rest is a prefix of the next epoch's order.
    budgets = store(
        leaves.join(granted.drop("__root"), names)
        .withColumn("__whole", F.floor(F.col("granted") / F.col("__supply") + F.lit(1e-9)))
        .withColumn("__rest", F.greatest(F.col("granted") - F.col("__whole") * F.col("__supply"), F.lit(0.0)))
        .select(*names, "__whole", "__rest")
    )
    place = F.xxhash64(F.lit(seed), F.col("__whole"), F.col("__id").cast("string"))
    bucket = F.shiftright(place, 52)
    ordered = base.join(budgets.where("__rest >= 0.5"), names).withColumns({"__place": place, "__bucket": bucket})
    filled = Window.partitionBy(*names).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    last_bucket = (
        ordered.groupBy(*names, "__rest", "__bucket").agg(F.sum("__tokens").alias("__sum"))
        .withColumn("__before", F.coalesce(F.sum("__sum").over(filled), F.lit(0)))
        .where("__before < __rest and __before + __sum >= __rest")
        .select(*names, "__bucket", "__before")
    )
    inside = Window.partitionBy(*names).orderBy("__place", "__id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ordered.join(last_bucket, [*names, "__bucket"])
        .withColumn("__start", F.col("__before") + F.coalesce(F.sum("__tokens").over(inside), F.lit(0)))
        .where("__start < __rest")
        .groupBy(*names).agg(F.max("__place").alias("__cut"))
    )
    chosen = keyed.join(store(budgets.join(cuts, names, "left").drop("__rest")), names)
    place = F.xxhash64(F.lit(seed), F.col("__whole"), F.col(id_col).cast("string"))
    times = F.col("__whole") + F.when(place <= F.col("__cut"), 1).otherwise(0)
    return (
        chosen.withColumn("__times", times).where("__times > 0")
        .withColumn(epoch_col, F.explode(F.sequence(F.lit(1), F.col("__times").cast("int"))))
        .select(*[c for c in docs.columns if c.lower() != epoch_col.lower()], epoch_col)
    )
