"""What sold items tell: price changes, shipping lanes and products bought together.

An item is an order's row with its number; rows that share both are copies.
Only items of orders whose status is exactly ``delivered`` take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import money, nan_to_null, utc_date
from marketlens.model import DELIVERED_STATUS
from marketlens.operators.ranks import exact_median
from marketlens.plans.trends import account_rows, delivered_items

EARTH_RADIUS_KM = 6371.0

#: Width in degrees of the cells in which the middle of a prefix's points is looked for.
MEDIAN_CELL = 0.01


def item_price_changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each sold item's price next to the price at the same product's previous sale.

    The previous sale is the latest one strictly before that has a price; of
    several at that moment the lowest price counts. Items of one order were sold
    at the same moment, so they share it.

    A product can hold a large share of all sales. Its sales are therefore
    compared within each day, and the last sale of every day is carried over to
    the days after it: a task sees one day of a product, or one row per day.
    """
    priced = F.when(F.col("price").isNotNull(), F.struct(F.col("at").alias("at"), (-F.col("price")).alias("lowest")))
    sales = (
        delivered_items(orders, items, "product_id", nan_to_null("price").alias("price"))
        .withColumn("at", F.unix_micros("sold_at"))
        .withColumn("day", utc_date("sold_at"))
        .withColumn("latest", priced)
    )
    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sales.groupBy("product_id", "day")
        .agg(F.max("latest").alias("latest"))
        .select("product_id", "day", F.max("latest").over(earlier_days).alias("carried"))
    )
    same_day = Window.partitionBy("product_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    previous = F.coalesce(F.col("within"), F.col("carried"))
    before = F.col("previous_price")
    return (
        sales.withColumn("within", F.max("latest").over(same_day))
        .join(carried, ["product_id", "day"])
        .withColumn("previous", previous)
        .withColumn("previous_price", -F.col("previous.lowest"))
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "sold_at",
            "price",
            F.timestamp_micros("previous.at").alias("previous_sold_at"),
            "previous_price",
            (F.try_divide(F.col("price") - before, before) * 100).alias("change_pct"),
        )
    )


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """The shortest way over the surface of a sphere, between points in degrees."""
    rise, turn = F.radians(to_latitude - latitude) / 2, F.radians(to_longitude - longitude) / 2
    half = F.pow(F.sin(rise), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * F.pow(F.sin(turn), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def prefix_centres(geolocation: DataFrame) -> DataFrame:
    """(prefix, latitude, longitude): the medians of all points of each zip prefix, which far-off points hardly move."""
    points = geolocation.where("geolocation_zip_code_prefix is not null").select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        nan_to_null("geolocation_lat").alias("latitude"),
        nan_to_null("geolocation_lng").alias("longitude"),
    )
    latitude, longitude = (exact_median(points, ["prefix"], c, MEDIAN_CELL, c) for c in ("latitude", "longitude"))
    return latitude.join(longitude, "prefix")


def state_shipping_lanes(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Delivered items from each seller state to each customer state: number, freight, distance and days.

    Distances lead between the centres of the zip prefixes of seller and account.
    They are computed once per pair of prefixes, after the items were summed by
    it. Days run from purchase to delivery, with fractions.
    """
    took = F.unix_micros("delivered_at") - F.unix_micros("sold_at")
    arrivals = orders.select("order_id", F.col("order_delivered_customer_date").alias("delivered_at"))
    per_pair = (
        delivered_items(orders, items, "seller_id", "freight_value")
        .join(arrivals, "order_id")
        .join(sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("from_prefix")), "seller_id")
        .join(account_rows(customers, "customer_state", F.col("customer_zip_code_prefix").alias("to_prefix")), "customer_id")
        .where("seller_state is not null and customer_state is not null")
        .groupBy("seller_state", "customer_state", "from_prefix", "to_prefix")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(money("freight_value")).alias("freight"),
            F.count(money("freight_value")).alias("freights"),
            F.sum(took).alias("took"),
            F.count(took).alias("arrived"),
        )
    )
    centres = prefix_centres(geolocation)
    start, end = (centres.select(*[F.col(c).alias(f"{side}_{c}") for c in centres.columns]) for side in ("from", "to"))
    distance = great_circle_km(*[F.col(f"{side}_{c}") for side in ("from", "to") for c in ("latitude", "longitude")])
    located = per_pair.join(start, "from_prefix", "left").join(end, "to_prefix", "left").withColumn("km", distance)
    known = F.when(F.col("km").isNotNull(), F.col("items"))
    micros_a_day = 86_400_000_000
    return located.groupBy("seller_state", "customer_state").agg(
        F.sum("items").cast("bigint").alias("item_count"),
        F.coalesce(F.sum(known), F.lit(0)).cast("bigint").alias("located_count"),
        F.try_divide(F.sum("freight").cast("double"), F.sum("freights")).alias("mean_freight_value"),
        F.try_divide(F.sum(F.col("km") * F.col("items")), F.sum(known)).alias("mean_distance_km"),
        F.try_divide(F.sum("took") / micros_a_day, F.sum("arrived")).alias("mean_delivery_days"),
    )


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often than chance they do.

    The lift compares the orders that hold both with what independent products
    would share. An order contributes one row for each of its pairs, which are the
    rows asked for; they are counted before they move.
    """
    delivered = orders.where(F.col("order_status") == DELIVERED_STATUS).select("order_id")
    held = items.select("order_id", "product_id").distinct().join(delivered, "order_id")
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (held.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    counted = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    baskets = held.select(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
