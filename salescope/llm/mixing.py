"""Mixing sources to target weights, with DataFrame functions only.

Documents form a tree: domain, language, source. A token budget goes down the tree by weight.
No node gets more than its documents can give in ``max_epochs`` passes; what it can't take goes
to its siblings first, and to its parent's siblings only when all siblings are full. Each leaf then
takes a prefix of its budget's length from its epochs, each epoch being a seeded order of its documents.

The prefix is cut in two steps, so that no leaf has to be sorted in one task: token sums over
4,096 ranges of the seeded order find the range in which the budget ends, and only the documents
of that range are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.tables import durable
from salescope.operators.joins import join_small

LEVELS = ("domain", "lang", "source")
_LEAF = ["_lang", "_source"]
_RANGE_BITS = 12


def text_tokens(text: Column | str = "text") -> Column:
    """Tokens of a text, taken as four bytes each; 0 for a null or empty one."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def _sizes(counted: str | None) -> Column:
    """Tokens of each document: its count in the column ``counted`` where there is one, else the estimate; 0 without text."""
    return F.when(text_tokens() > 0, F.coalesce(F.col(counted).cast("bigint"), text_tokens())).otherwise(F.lit(0)) if counted else text_tokens()


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")), "_source": F.coalesce(F.col("source").cast("string"), F.lit(""))})


def _weight(name: str, weights: Mapping[str, float]) -> Column:
    """The weight of each node of a level, at least 0."""
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col(name)].cast("double") if weights else F.lit(None).cast("double")
    return F.greatest(F.coalesce(given, F.sqrt("tokens")), F.lit(0.0))


def _share_out(nodes: DataFrame, parents: Sequence[str], name: str, weights: Mapping[str, float]) -> DataFrame:
    """Give each child of a parent its part of ``budget``: by weight, capped at ``most``, with what is over going to its siblings.

    A child is full if the budget reaches it in the order of ``most`` by weight; the others share the rest by weight.
    """
    siblings = Window.partitionBy(*parents)
    before = siblings.orderBy("_ratio", name).rowsBetween(Window.unboundedPreceding, -1)
    ranked = nodes.withColumn("_weight", _weight(name, weights)).withColumn("_ratio", F.when(F.col("_weight") > 0, F.col("most") / F.col("_weight")).otherwise(F.lit(float("inf"))))
    placed = ranked.withColumn("_full_before", F.coalesce(F.sum("most").over(before), F.lit(0))).withColumn("_rest", F.sum("_weight").over(siblings) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    full = placed.withColumn("_full", (F.col("_weight") > 0) & (F.col("budget") >= F.col("_full_before") + F.col("_ratio") * F.col("_rest") * (1 - 1e-12)))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("most"))).over(siblings), F.lit(0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(siblings)
    part = F.when(F.col("_full"), F.col("most")).when(open_weight > 0, left * F.col("_weight") / open_weight).otherwise(F.lit(0))
    return full.withColumn("budget", F.least(F.col("most"), F.greatest(part, F.lit(0)).cast("double"))).drop("_weight", "_ratio", "_full_before", "_rest", "_full")


def plan_mixture(docs: DataFrame, weights: Mapping[str, Mapping[str, float]] | None = None, domains: Mapping[str, str] | None = None, share: float = 0.5, max_epochs: int = 4, seed: int = 11, counted: str | None = None) -> DataFrame:
    """One row per leaf (``domain``, ``lang``, ``source``): its ``tokens``, its ``budget`` and where its selection ends.

    ``share`` of all tokens is the budget. ``weights`` has weights by level and name; a node
    without one weighs the square root of its tokens, which favours small nodes. ``domains``
    names each source's domain; a source not named there is ``broad`` if it holds over a tenth of all
    tokens, else ``niche``. Null languages and sources count as the empty name. Without any text no leaf remains.
    ``counted`` names a column of real token counts; without it, and where it is null, four bytes of text count as a token.
    """
    weights, domains = weights or {}, domains or {}
    sized = durable(_keyed(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), *_LEAF, _sizes(counted).alias("tokens")).where("tokens > 0"))
    # One row per leaf from here on: sums were taken before any window.
    leaves = sized.groupBy(*_LEAF).agg(F.sum("tokens").alias("tokens"))
    by_source = F.sum("tokens").over(Window.partitionBy("_source")) / F.sum("tokens").over(Window.partitionBy())
    named = F.create_map(*[F.lit(x) for pair in domains.items() for x in pair])[F.col("_source")] if domains else F.lit(None).cast("string")
    leaves = durable(leaves.withColumn("domain", F.coalesce(named, F.when(by_source > 0.1, "broad").otherwise("niche"))))
    # What a node can take is what its leaves can give; a leaf under a weight of 0 gives nothing, so its part goes to others.
    gives = reduce(lambda a, b: a & b, [_weight(name, weights.get(level, {})) > 0 for level, name in zip(LEVELS, ("domain", *_LEAF))])
    leaves = leaves.withColumn("most", F.when(gives, F.col("tokens") * max_epochs).otherwise(0).cast("double"))
    sums = [F.sum("tokens").alias("tokens"), F.sum("most").alias("most")]
    nodes = leaves.groupBy("domain").agg(*sums)
    nodes = nodes.withColumns({"budget": F.sum("tokens").over(Window.partitionBy()) * F.lit(float(min(share, max_epochs)))})
    budgets = _share_out(nodes, [], "domain", weights.get("domain", {}))
    for parents, name, column in ((["domain"], "_lang", "lang"), (["domain", "_lang"], "_source", "source")):
        children = leaves.groupBy(*parents, name).agg(*sums)
        budgets = _share_out(children.join(budgets.select(*parents, "budget"), parents), parents, name, weights.get(column, {}))
    budgets = durable(budgets.withColumn("budget", F.floor(F.col("budget") + 1e-6)).withColumn("epochs", F.floor(F.col("budget") / F.col("tokens"))))

    # Where the last, partial epoch of each leaf ends: in which range of its seeded order, and how far into it.
    drawn = join_small(sized.withColumnRenamed("tokens", "_own"), budgets.select(*_LEAF, "epochs"), _LEAF).withColumn("_range", _range(_draw(seed)))
    upto = Window.partitionBy(*_LEAF).orderBy("_range")
    sums = drawn.groupBy(*_LEAF, "_range").agg(F.sum("_own").alias("_own")).withColumn("_end", F.sum("_own").over(upto))
    last = F.col("budget") - F.col("epochs") * F.col("tokens")
    ends = sums.join(budgets, _LEAF).where(F.col("_end") > last).groupBy(*_LEAF).agg(F.min("_range").alias("cut_range"), F.min_by(last - (F.col("_end") - F.col("_own")), "_range").alias("cut_tokens"))
    planned = budgets.join(ends, _LEAF, "left")
    return durable(planned.select("domain", F.col("_lang").alias("lang"), F.col("_source").alias("source"), "tokens", "budget", "epochs", "cut_range", "cut_tokens"))


def _draw(seed: int) -> Column:
    """A document's place in the seeded order of the epoch that its leaf takes only in part."""
    return F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id").cast("bigint"))


def _range(draw: Column) -> Column:
    return F.shiftrightunsigned(draw, 64 - _RANGE_BITS)


def draw_mixture(docs: DataFrame, plan: DataFrame, seed: int = 11, counted: str | None = None) -> DataFrame:
    """The documents that ``plan`` takes, with all their columns and ``copies``, in how many epochs each is taken.

    ``seed`` and ``counted`` must be the plan's. Documents without text are never taken. A column ``copies``
    that ``docs`` already has is replaced.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns if name != "copies"]
    leaf = plan.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct("epochs", "cut_range", "cut_tokens").alias("_plan"))
    keyed = join_small(_keyed(docs).withColumn("_tokens", _sizes(counted)).where("_tokens > 0"), leaf, _LEAF)
    order = F.xxhash64(F.lit(seed), F.col("_plan.epochs"), F.col("doc_id").cast("bigint"))
    placed = keyed.withColumn("_draw", order).withColumn("_side", F.coalesce(F.signum(_range(F.col("_draw")) - F.col("_plan.cut_range")), F.lit(1)))
    # Only the one range in which a leaf's budget ends needs an order of single documents.
    running = F.sum("_tokens").over(Window.partitionBy(*_LEAF).orderBy("_draw", "doc_id", "_tokens").rowsBetween(Window.unboundedPreceding, 0))
    inner = placed.where("_side != 0").withColumn("copies", F.col("_plan.epochs") + F.when(F.col("_side") < 0, 1).otherwise(0))
    border = placed.where("_side = 0").withColumn("copies", F.col("_plan.epochs") + F.when(running <= F.col("_plan.cut_tokens"), 1).otherwise(0))
    return inner.unionByName(border).where("copies > 0").select(*columns, F.col("copies").cast("bigint").alias("copies"))
