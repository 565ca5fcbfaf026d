"""Products for past buyers that they haven't bought yet.

Members and SKUs get factors by alternating least squares over who bought
what.  Members are then scored in blocks: a block of member factors times the
factors of all SKUs, plus how widely each SKU is bought.  What a member owns
is taken out before the best are chosen, however much that is.  The catalogue
bounds the number of SKUs, so their factors go to every task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbering import numbered
from tillroll.operators.purchases import member_purchase_lines

#: Members scored at a time.
BLOCK = 1024


def numbered_baskets(lines: DataFrame) -> DataFrame:
    """(member_no, member_id, skus) per buying member."""
    baskets = (member_purchase_lines(lines).where(F.col("sku_id").isNotNull()).groupBy("member_id")
               .agg(F.array_sort(F.collect_set("sku_id")).alias("skus")))
    return numbered(baskets, "no").select(F.col("no").cast("int").alias("member_no"), "member_id", "skus")


def recommend_products(lines: DataFrame, before: dt.date, per_member: int = 10, rank: int = 16,
                       popularity: float = 1.0, seed: int = 7) -> DataFrame:
    """(member_id, rank, sku_id, score): for each member with purchases dated
    before ``before``, the best SKUs that others bought by then and the member
    did not; fewer than ``per_member`` if there are no more."""
    baskets = numbered_baskets(lines.where(F.col("date_id") < F.lit(before)))
    buyers = baskets.select(F.explode("skus").alias("sku_id")).groupBy("sku_id").count().orderBy("sku_id").toPandas()
    skus, share = buyers["sku_id"].to_numpy(np.int64), buyers["count"].to_numpy(np.float64)
    if not len(skus):
        return baskets.select("member_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("sku_id"),
                              F.lit(0.0).alias("score")).limit(0)
    share = (popularity * share / share.max()).astype(np.float32)
    numbers = lines.sparkSession.createDataFrame([(int(s), i) for i, s in enumerate(skus)], "sku_id long, sku_no int")
    bought = (baskets.select("member_no", F.explode("skus").alias("sku_id")).join(F.broadcast(numbers), "sku_id")
              .select("member_no", "sku_no", F.lit(1.0).alias("bought")))
    model = ALS(rank=rank, maxIter=8, regParam=0.1, alpha=5.0, implicitPrefs=True, userCol="member_no", itemCol="sku_no",
                ratingCol="bought", seed=seed).fit(bought)
    factors = np.zeros((len(skus), rank), np.float32)
    for r in model.itemFactors.collect():
        factors[r["id"]] = r["features"]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, BLOCK):
                block = rows.slice(at, BLOCK)
                scores = block["features"].flatten().to_numpy().reshape(-1, rank) @ factors.T + share
                owned = block["skus"]
                scores[owned.value_parent_indices().to_numpy(), np.searchsorted(skus, owned.flatten().to_numpy())] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :per_member]
                top = np.take_along_axis(scores, order, axis=1)
                member, place = np.nonzero(np.isfinite(top))
                yield pa.RecordBatch.from_arrays(
                    [block["member_id"].take(pa.array(member)), pa.array((place + 1).astype(np.int32)),
                     pa.array(skus[order[member, place]]), pa.array(top[member, place].astype(np.float64))],
                    ["member_id", "rank", "sku_id", "score"])

    return (baskets.join(model.userFactors.withColumnRenamed("id", "member_no"), "member_no")
            .select("member_id", "skus", "features").mapInArrow(best, "member_id long, rank int, sku_id long, score double"))
