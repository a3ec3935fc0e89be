"""What must be made and bought to deliver sale orders, for the branch that sells.

``part_lists`` has product_id, part_id and quantity: how much of a part one unit
of a product takes. A part may have parts itself.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import stored

_QUANTITY = "decimal(18,4)"


def resolved_parts(part_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parts, cyclic)``: all parts of each product through all levels, and the products that can't be resolved.

    Quantities are multiplied along each path and summed over the paths. A product is resolved once all its
    parts are, so the number of rounds is the depth of the lists; a product that holds itself, and every one
    above it, never is.
    """
    lists = stored(part_lists.groupBy("product_id", "part_id").agg(F.sum("quantity").cast(_QUANTITY).alias("quantity")), "part-lists")
    left, levels = stored(lists.select("product_id").distinct(), "unresolved-products"), []
    while True:
        waiting = lists.join(left.select(F.col("product_id").alias("part_id")), "part_id", "left_semi").select("product_id")
        ready = stored(left.join(waiting, "product_id", "left_anti"), "resolvable-products")
        if ready.isEmpty():
            break
        direct = lists.join(ready, "product_id", "left_semi")
        found = direct
        if levels:
            below = functools.reduce(DataFrame.unionAll, levels).select(
                F.col("product_id").alias("via"), F.col("part_id").alias("part"), F.col("quantity").alias("each"))
            deeper = direct.join(below, F.col("part_id") == F.col("via")).select(
                "product_id", F.col("part").alias("part_id"), (F.col("quantity") * F.col("each")).cast(_QUANTITY).alias("quantity"))
            found = direct.unionAll(deeper.select(direct.columns))
        levels.append(stored(found.groupBy("product_id", "part_id").agg(F.sum("quantity").cast(_QUANTITY).alias("quantity")), "parts"))
        left = stored(left.join(ready, "product_id", "left_anti"), "unresolved-products")
    return functools.reduce(DataFrame.unionAll, levels) if levels else lists.where("false"), left


def supply_orders(demand: DataFrame, part_lists: DataFrame) -> DataFrame:
    """One supply order per sale order and product: ``make`` what has a part list, ``buy`` what has none.

    ``demand`` has order_id, branch_id, product_id and quantity. Parts that several lines or products of an order need
    are added up, and every order carries the branch of the sale. A product whose part list holds itself is
    returned as ``cyclic``, without its parts.
    """
    parts, cyclic = resolved_parts(part_lists)
    wanted = demand.groupBy("order_id", "branch_id", "product_id").agg(F.sum("quantity").cast(_QUANTITY).alias("quantity"))
    each = parts.withColumnRenamed("quantity", "each")
    needed = wanted.join(each, "product_id").select(
        "order_id", "branch_id", F.col("part_id").alias("product_id"), (F.col("quantity") * F.col("each")).cast(_QUANTITY).alias("quantity"))
    made = parts.select("product_id").distinct().withColumn("supply", F.lit("make")).unionAll(cyclic.withColumn("supply", F.lit("cyclic")))
    total = wanted.unionByName(needed).groupBy("order_id", "branch_id", "product_id").agg(
        F.sum("quantity").cast(_QUANTITY).alias("quantity"))
    return total.join(made, "product_id", "left").select(
        "order_id", "branch_id", "product_id", "quantity", F.coalesce("supply", F.lit("buy")).alias("supply"))
