"""Products that each buyer hasn't bought yet but is likely to."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.model import ShopTables
from salescope.operators.dealing import dealt_by, parts_for
from salescope.operators.facts import completed_orders
from salescope.operators.ranking import top_k_per_group
from salescope.operators.sampling import assign_surrogate_keys
from salescope.session import checkpoint_root

#: The list of all products, beside those of the groups, which count from 0.
_ALL = -1
#: Nearly all customers need only so many first places of a list. They are sent to every task, as all customers ask for the same ones.
_FIRST_PLACES = 1000


def completed_purchases(tables: ShopTables) -> DataFrame:
    """``customer_id``, ``product_id`` and ``order_date`` of every line of a completed order."""
    orders = completed_orders(tables.shop_orders).select("order_id", "customer_id", "order_date")
    return tables.order_items.select("order_id", "product_id").join(orders, "order_id").select("customer_id", "product_id", "order_date")


def product_groups(bought: DataFrame, groups: int = 6, factors: int = 12, seed: int = 17) -> DataFrame:
    """``product_id`` and ``taste``: products that the same customers buy share a group.

    ``bought`` holds each pair of ``customer_id`` and ``product_id`` once. Customers and products are factorised together, which
    Spark does in blocks on the executors; products whose factors point the same way form a group.
    """
    number = lambda name: assign_surrogate_keys(bought.select(name).distinct(), [name], f"{name}_no").withColumn(f"{name}_no", F.col(f"{name}_no").cast("int"))
    products = number("product_id").checkpoint(eager=True)
    pairs = bought.join(products, "product_id").join(number("customer_id"), "customer_id").select("customer_id_no", "product_id_no", F.lit(1.0).alias("bought"))
    model = ALS(rank=factors, maxIter=8, regParam=0.05, alpha=10.0, implicitPrefs=True, userCol="customer_id_no", itemCol="product_id_no", ratingCol="bought", seed=seed).fit(pairs)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    points = model.itemFactors.where(length > 0).select(F.col("id").alias("product_id_no"), array_to_vector(F.col("features").cast("array<double>")).alias("features")).checkpoint(eager=True)
    if points.isEmpty():
        return products.select("product_id", F.lit(0).alias("taste"))
    found = KMeans(k=groups, distanceMeasure="cosine", seed=seed, predictionCol="taste").fit(points).transform(points)
    return products.join(found, "product_id_no", "left").select("product_id", F.coalesce("taste", F.lit(0)).alias("taste"))


def recommend_products(purchases: DataFrame, n: int = 10, groups: int = 6, doubt: float = 0.5) -> DataFrame:
    """The ``n`` likeliest new products of each customer: ``customer_id``, ``rank`` (1 is the likeliest) and ``product_id``.

    ``purchases`` has ``customer_id`` and ``product_id``; repeated rows and rows without either don't matter. Customers who lack
    fewer than ``n`` products get all of these; without purchases there are no rows.

    A product's score is its number of buyers, times how much more often the customer buys from its group than others do.
    ``doubt`` is the number of purchases that the average of all customers counts for, as one purchase says little.

    Within a group, the score follows the number of buyers. So a customer who bought b products of a group needs only its first
    b + ``n`` ones, and of the groups they never bought from only the first ones of all products. No customer meets every product.
    """
    checkpoint_root(purchases.sparkSession)
    bought = purchases.select("customer_id", "product_id").dropna().distinct().checkpoint(eager=True)
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("rank"), "product_id")
    grouped = product_groups(bought, groups).checkpoint(eager=True)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).join(grouped, "product_id")
    lists = buyers.unionByName(buyers.withColumn("taste", F.lit(_ALL)))
    numbered = assign_surrogate_keys(lists, ["taste", F.desc("buyers"), "product_id"], "place").checkpoint(eager=True)
    sizes = numbered.groupBy("taste").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"), F.sum("buyers").alias("sold"))
    places = numbered.join(F.broadcast(sizes), "taste").select("taste", (F.col("place") - F.col("first")).alias("place"), "product_id", "buyers")

    own = bought.join(grouped, "product_id").groupBy("customer_id", "taste").agg(F.count(F.lit(1)).alias("own"))
    own = own.unionByName(own.groupBy("customer_id").agg(F.lit(_ALL).alias("taste"), F.sum("own").alias("own")))
    total = bought.agg(F.count(F.lit(1))).scalar()
    # One row a group, so the broadcast is bounded by ``groups``.
    weight = F.when(F.col("taste") == _ALL, 0.0).otherwise(F.col("own") * total / F.col("sold")) + doubt
    wanted = own.join(F.broadcast(sizes), "taste").select("customer_id", "taste", weight.alias("weight"), F.least(F.col("own") + n, "size").alias("places")).checkpoint(eager=True)
    parts = parts_for(wanted.agg(F.sum("places")).first()[0])
    asked = lambda first, end: wanted.where(F.col("places") > first).select("customer_id", "taste", "weight", F.explode(F.sequence(F.lit(first).cast("bigint"), end - 1)).alias("place"))
    early = asked(0, F.least("places", F.lit(_FIRST_PLACES))).join(F.broadcast(places.where(F.col("place") < _FIRST_PLACES)), ["taste", "place"])
    late = asked(_FIRST_PLACES, F.col("places")).join(places.where(F.col("place") >= _FIRST_PLACES), ["taste", "place"])
    pair = ["customer_id", "product_id"]
    scores = early.unionByName(late).select(*pair, (F.col("weight") * F.col("buyers")).alias("score"))
    likely = dealt_by(scores, pair, parts).groupBy(*pair).agg(F.max("score").alias("score"))
    new = dealt_by(likely.join(dealt_by(bought, pair, parts), pair, "left_anti"), "customer_id", parts)
    return top_k_per_group(new, ["customer_id"], [F.desc("score"), F.col("product_id")], n, rank_name="rank").select("customer_id", "rank", "product_id")
