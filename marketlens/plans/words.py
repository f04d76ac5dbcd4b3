"""The words that mark bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import flag

LOW_SCORES = (1, 2)


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """For each word of the reviews: how many have it, how many of those are bad, and the lift over all reviews.

    A word is a run of letters in title or message, in lower case. A review counts
    once for each of its words. Only reviews with a score and a word take part;
    bad ones have a score of 1 or 2.
    """
    def letters(column: str):
        return F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))

    read = reviews.where(F.col("review_score").isNotNull()).select(
        flag(F.col("review_score").isin(*LOW_SCORES)).alias("low"),
        F.array_union(letters("review_comment_title"), letters("review_comment_message")).alias("words"),
    )
    overall = read.where(F.size("words") > 0).select(F.avg("low")).scalar()
    counted = read.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("low").cast("bigint").alias("low_count")
    )
    share = F.col("low_count") / F.col("review_count")
    return counted.select("word", "review_count", "low_count", share.alias("low_share"), F.try_divide(share, overall).alias("lift"))
