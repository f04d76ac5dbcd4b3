from pyspark.sql import functions as F

from marketlens.llm.sampling import SPARE, draw_limit


def test_a_drawn_sample_is_bounded_and_large_enough(spark):
    # Every value comes five times, and one value makes up a third of all rows.
    hot = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20_000)
    hashes = spark.range(100_000).select(F.xxhash64(hot).alias("hash"))
    drawn = hashes.where(F.col("hash") <= draw_limit(hashes, 1000)).distinct().count()
    assert 1000 <= drawn <= 1000 * SPARE * 1.2


def test_a_small_or_empty_table_is_drawn_whole(spark):
    hashes = spark.range(50).select(F.xxhash64("id").alias("hash"))
    assert hashes.where(F.col("hash") <= draw_limit(hashes, 50)).count() == 50
    assert draw_limit(hashes.limit(0), 50) == 2**63 - 1
