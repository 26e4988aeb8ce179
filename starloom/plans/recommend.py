"""Product recommendations learned from which products the same customers buy.

Every customer has a signature of pseudo-random signs.  A product's vector is the
weighted sum of its customers' signatures, so two products that share many
customers have similar vectors, without counting any pair of products.  A
customer's vector is the mean over the products they bought.  Products are ranked
by how many customers buy them, raised by their likeness to the customer; how
much likeness counts is learned by predicting each customer's last day in the
training data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import inputs
from starloom.session import stored

#: Signs in a signature.
SIGNS = 64
#: Products scored at once; this bounds what a task holds and what is broadcast.
PRODUCTS_AT_ONCE = 1 << 15
#: Weights of likeness that are tried.
WEIGHTS = (0.0, 0.1, 0.2, 0.4, 0.8, 1.6)

_CUSTOMERS_AT_ONCE = 1024


def sold_lines(purchases: DataFrame) -> DataFrame:
    """Lines that sell a known product to a known customer; cancellations don't."""
    cancelled = F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False))
    return purchases.where(~cancelled).dropna(subset=["customer_id", "stock_code"]).select(
        "customer_id", "stock_code", F.to_date("invoice_date").alias("day")
    )


def without_last_day(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines before each customer's latest day, and those of that day.

    A customer who bought on one day only has all lines in the first part.  Lines
    without a date never are of the latest day.
    """
    days = lines.groupBy("customer_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dated = lines.join(days, "customer_id")
    held_out = F.coalesce((F.col("first") < F.col("last")) & (F.col("day") == F.col("last")), F.lit(False))
    return dated.where(~held_out).select(*lines.columns), dated.where(held_out).select(*lines.columns)


def product_vectors(baskets: DataFrame) -> DataFrame:
    """``stock_code``, its number of ``customers`` and its ``vector``; ``baskets`` has the codes that each customer has."""
    bought = baskets.select("customer_id", F.size("have").alias("products"), F.explode("have").alias("stock_code"))
    # A customer who buys everything says little about what goes together.
    weight = 1 / F.sqrt("products")
    signature = F.xxhash64("customer_id")
    signs = [F.when(F.getbit(signature, F.lit(i)) == 1, weight).otherwise(-weight) for i in range(SIGNS)]
    sums = bought.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("customers"), *[F.sum(s).alias(f"s{i}") for i, s in enumerate(signs)]
    )
    vector = F.array(*[F.col(f"s{i}") / F.sqrt("customers") for i in range(SIGNS)])
    return sums.select("stock_code", "customers", vector.alias("vector"))


def _blocks(products: DataFrame) -> Iterator[list]:
    """The products in blocks of bounded size, one at a time."""
    blocks = -(-products.count() // PRODUCTS_AT_ONCE) or 1
    for block in range(blocks):
        yield products.where(F.pmod(F.xxhash64("stock_code"), F.lit(blocks)) == block).collect()


def customer_vectors(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer the codes they ``have`` and the mean ``vector`` of these products.

    Each block of products is broadcast and adds its part to the means, so no
    vector is copied to the lines that name its product.
    """
    schema = T.StructType([*baskets.select("customer_id", "have").schema, T.StructField("vector", T.ArrayType(T.DoubleType()))])
    known = baskets.select("customer_id", "have", F.array_repeat(F.lit(0.0), SIGNS).alias("vector"))
    for rows in _blocks(products):
        vectors = np.array([r["vector"] for r in rows] + [[0.0] * SIGNS])
        shared = baskets.sparkSession.sparkContext.broadcast(([r["stock_code"] for r in rows], vectors))

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            codes, vectors = shared.value
            codes = pa.array(codes, pa.string())
            for batch in batches:
                for at in range(0, batch.num_rows, _CUSTOMERS_AT_ONCE):
                    part = batch.slice(at, _CUSTOMERS_AT_ONCE)
                    have = part["have"]
                    # Products of other blocks take the zeros at the end.
                    place = pc.fill_null(pc.index_in(have.flatten(), value_set=codes), len(codes)).to_numpy()
                    sizes = have.value_lengths().to_numpy()
                    sums = np.add.reduceat(vectors[place], np.cumsum(sizes) - sizes)
                    means = part["vector"].flatten().to_numpy().reshape(-1, SIGNS) + sums / sizes[:, None]
                    ends = np.arange(0, means.size + 1, SIGNS, dtype=np.int32)
                    vector = pa.ListArray.from_arrays(pa.array(ends), pa.array(means.ravel()))
                    yield pa.RecordBatch.from_arrays([part["customer_id"], have, vector], names=["customer_id", "have", "vector"])

        known = known.mapInArrow(add, schema)
    return known


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def best_products(customers: DataFrame, products: DataFrame, weights, most: int) -> DataFrame:
    """The ``most`` best products that each customer lacks, for every weight of likeness.

    Products are scored in blocks of bounded size, which are broadcast one at a
    time; the best of each block are then ranked together.
    """
    spark = customers.sparkSession
    schema = "customer_id int, weight double, score double, customers bigint, stock_code string"
    found = None
    for rows in _blocks(products):
        rows.sort(key=lambda r: (-r["customers"], r["stock_code"].encode()))
        sold = np.array([r["customers"] for r in rows], dtype=np.int64)
        vectors = _unit(np.array([r["vector"] for r in rows], dtype=np.float32).reshape(len(rows), SIGNS))
        shared = spark.sparkContext.broadcast(([r["stock_code"] for r in rows], sold, vectors))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            codes, sold, vectors = shared.value
            place = {code: i for i, code in enumerate(codes)}
            for batch in batches:
                for at in range(0, batch.num_rows, _CUSTOMERS_AT_ONCE):
                    ids, have, own = (column.to_pylist() for column in batch.slice(at, _CUSTOMERS_AT_ONCE).columns)
                    likeness = _unit(np.array(own, dtype=np.float32)) @ vectors.T
                    for weight in weights:
                        total = np.log1p(sold) + weight * likeness
                        for i, codes_had in enumerate(have):
                            total[i, [place[c] for c in codes_had if c in place]] = -np.inf
                        best = np.argsort(-total, axis=1, kind="stable")[:, :most]
                        customer, rank = np.nonzero(np.take_along_axis(total, best, axis=1) > -np.inf)
                        chosen = best[customer, rank]
                        columns = [
                            pa.array([ids[i] for i in customer], pa.int32()),
                            pa.array(np.full(len(chosen), weight, dtype=np.float64)),
                            pa.array(total[customer, chosen].astype(np.float64)),
                            pa.array(sold[chosen]),
                            pa.array([codes[i] for i in chosen], pa.string()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, names=["customer_id", "weight", "score", "customers", "stock_code"])

        part = customers.select("customer_id", "have", "vector").mapInArrow(score, schema)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("customer_id", "weight").orderBy(F.desc("score"), F.desc("customers"), "stock_code")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _learned(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products and customers with their vectors, from training lines."""
    baskets = lines.groupBy("customer_id").agg(F.collect_set("stock_code").alias("have")).where(F.size("have") > 0)
    baskets = stored(baskets, "customer-products")
    products = stored(product_vectors(baskets), "product-vectors")
    return products, stored(customer_vectors(baskets, products), "customer-vectors")


def likeness_weight(lines: DataFrame, most: int, customers: int = 100_000) -> float:
    """The weight that predicts the latest day of at most ``customers`` customers best."""
    earlier, last_day = without_last_day(lines)
    products, known = _learned(earlier)
    outcome = last_day.select("customer_id", "stock_code").distinct()
    sample = known.join(outcome.select("customer_id"), "customer_id", "left_semi")
    # The limit leaves one partition; its customers are dealt out again to be scored.
    sample = sample.orderBy(F.xxhash64("customer_id")).limit(customers).repartition("customer_id")
    hits = best_products(sample, products, WEIGHTS, most).join(outcome, ["customer_id", "stock_code"])
    counts = {row["weight"]: row["count"] for row in hits.groupBy("weight").count().collect()}
    return max(WEIGHTS, key=lambda w: (counts.get(w, 0), -w))


def recommended_products(lines: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` products per customer that they have not bought: ``customer_id``, ``rank``, ``stock_code``.

    ``lines`` are sold lines as ``sold_lines`` gives them.  Fewer products come
    only if the customer lacks fewer.
    """
    lines = stored(lines, "training-lines")
    weight = likeness_weight(lines, most)
    products, customers = _learned(lines)
    return best_products(customers, products, (weight,), most).select("customer_id", "rank", "stock_code")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations learned from all accepted purchases but each customer's latest day, which is left for evaluation."""
    training, _ = without_last_day(sold_lines(inputs.accepted_purchases(spark, data_dir)))
    return recommended_products(training)
