"""Failure risk of an order item: the chance it ends canceled or unavailable.

Learned from resolved lines (the order was delivered or failed) with four
inputs: product category, seller, customer state and item price.  Category,
seller, state and the seller-within-category pair are each encoded as the
logit of a smoothed failure rate.  Training lines get out-of-fold rates
(computed without their own fold), and other lines get rates from all training
lines, so no line informs its own encoding.  The price enters as
``log(1 + price)``.  A logistic regression from Spark ML fits the weights with
distributed gradient passes.

Lines are split into training and held-out sets by a number derived from the
order id's hash, so all items of one order land on the same side and the split
is the same on every recomputation.  Every line is scored: resolved held-out
lines measure the model, and lines of orders still in flight get the risk the
model was built for.  When the session has a checkpoint folder, the lines and
their feature rows are written there once and reused.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.model import DELIVERED_STATUSES, FAILED_STATUSES

CATEGORICAL = ("product_category_name", "seller_id", "customer_state")
# Failures cluster on a few products; a seller's items within one category are
# the closest the four inputs come to a product, so that pair is encoded too.
ENCODED = CATEGORICAL + ("seller_category",)
FEATURES = tuple(f"{c}_risk" for c in ENCODED) + ("log_price",)


def risk_lines(
    orders, items, products, customers, holdout_fraction: float = 0.2, folds: int = 5
) -> DataFrame:
    """One row per item line with its inputs, label and split.

    ``split`` is ``train`` or ``test`` for resolved lines and ``open`` for lines
    of orders in any other status; ``label`` is 1 for a failed line.
    """
    cat = products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    # States join the orders, which are fewer than the items and need no customer id afterwards.
    placed = (
        orders.select("order_id", "customer_id", "order_status")
        .join(state, "customer_id", "left")
        .drop("customer_id")
    )
    lines = (
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
        .join(placed, "order_id")
        .join(cat, "product_id", "left")
    )
    failed = F.col("order_status").isin(list(FAILED_STATUSES))
    resolved = failed | F.col("order_status").isin(list(DELIVERED_STATUSES))
    # Pseudo-random numbers in [0, 1) per order, the same on every recomputation:
    # one picks the held-out set, the other the encoding fold.
    draw = F.xxhash64("order_id").cast("double") / float(2**64) + 0.5
    fold_draw = F.xxhash64("order_id", F.lit("fold")).cast("double") / float(2**64) + 0.5
    return lines.select(
        "order_id",
        "order_item_id",
        "product_id",
        *CATEGORICAL,
        "price",
        F.when(failed, 1.0).otherwise(0.0).alias("label"),
        F.when(~resolved | F.col("order_status").isNull(), "open")
        .when(draw < holdout_fraction, "test")
        .otherwise("train")
        .alias("split"),
        F.floor(fold_draw * folds).cast("int").alias("fold"),
        F.concat_ws("|", "seller_id", F.coalesce("product_category_name", F.lit(""))).alias(
            "seller_category"
        ),
    )


def _rates(train: DataFrame, column: str, prior: float, weight: float, folds: int) -> DataFrame:
    """The smoothed failure rates of each key: ``rates[i]`` without the lines of fold i, the last one with all lines."""

    def rate(counted: Column) -> Column:
        failures = F.coalesce(F.sum(F.when(counted, F.col("label"))), F.lit(0.0))
        return (failures + prior * weight) / (F.count(F.when(counted, 1)) + weight)

    without = [rate(F.col("fold") != fold) for fold in range(folds)]
    return train.groupBy(column).agg(F.array(*without, rate(F.lit(True))).alias("rates"))


def _encode(lines: DataFrame, rates: DataFrame, column: str, prior: float, folds: int) -> DataFrame:
    """Add ``<column>_risk``: the logit of the key's smoothed failure rate.

    Training lines get the rate from the *other* folds of the training lines
    (out-of-fold), so a line never informs its own encoding and the fitted
    weights are not inflated by it; held-out and open lines get the rate from
    all training lines.
    """
    place = F.when(F.col("split") == "train", F.col("fold")).otherwise(folds)
    rate = F.coalesce(F.get("rates", place), F.lit(prior))
    return (
        lines.join(rates, column, "left")
        .withColumn(f"{column}_risk", F.log(rate / (F.lit(1.0) - rate)))
        .drop("rates")
    )


def failure_risk_scores(
    orders,
    items,
    products,
    customers,
    smoothing: float = 20.0,
    holdout_fraction: float = 0.2,
    folds: int = 5,
) -> DataFrame:
    """Every item line scored with its failure probability by a model fit on training lines."""
    with ExitStack() as kept:

        def computed_once(df: DataFrame) -> DataFrame:
            kept.callback(df.persist().unpersist)
            df.count()
            return df

        lines = risk_lines(orders, items, products, customers, holdout_fraction, folds)
        # The lines feed every encoding, the feature rows the fit, the scoring and any
        # evaluation: write both once to the shared checkpoint folder, if there is one.
        shared = lines.sparkSession.sparkContext.getCheckpointDir()
        lines = lines.checkpoint() if shared else computed_once(lines)
        train = lines.where(F.col("split") == "train")
        # Smoothed base rate; kept strictly inside (0, 1) so its logit is finite.
        prior = train.select((F.sum("label") + 1.0) / (F.count(F.lit(1)) + 2.0)).first()[0]
        encoded = lines
        for column in ENCODED:
            # With their size known, Spark can send few rates to the lines instead of moving the lines.
            rates = computed_once(_rates(train, column, prior, smoothing, folds))
            encoded = _encode(encoded, rates, column, prior, folds)
        encoded = encoded.withColumn("log_price", F.log1p(F.coalesce(F.col("price"), F.lit(0.0)))).drop("fold", "seller_category")
        if shared:
            encoded = encoded.checkpoint()
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(encoded)
    model = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label").fit(
        assembled.where(F.col("split") == "train")
    )
    scored = model.transform(assembled)
    return scored.select(
        "order_id",
        "order_item_id",
        "product_id",
        *CATEGORICAL,
        "price",
        "split",
        F.col("label").cast("int").alias("is_failed"),
        vector_to_array("probability")[1].alias("failure_probability"),
    )


def holdout_metrics(scores: DataFrame) -> DataFrame:
    """Held-out area under the ROC curve, log loss and the base-rate log loss."""
    test = scores.where(F.col("split") == "test").select(
        F.col("is_failed").cast("double").alias("label"), "failure_probability"
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(test)
    p = F.least(F.greatest("failure_probability", F.lit(1e-12)), F.lit(1 - 1e-12))
    base = test.agg(F.avg("label")).first()[0] or 0.0
    q = F.lit(min(max(base, 1e-12), 1 - 1e-12))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    base_loss = -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))
    return test.agg(
        F.count(F.lit(1)).alias("test_lines"),
        F.sum("label").cast("bigint").alias("test_failures"),
        F.lit(auc).alias("auc"),
        F.avg(loss).alias("log_loss"),
        F.avg(base_loss).alias("base_rate_log_loss"),
    )
