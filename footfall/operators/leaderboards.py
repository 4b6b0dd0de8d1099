"""Top ads per day and area, computed from click counts per day, area, city and ad."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.leaderboards import leaderboard_json, leaderboards_to_json
from footfall.operators.ranking import rank_all, top_k

LEADERBOARD_KEY = ["click_day", "area"]
CITY_COUNT_KEY = ["click_day", "area", "city", "ad_id"]


def compute_area_totals(city_counts: DataFrame) -> DataFrame:
    """Aggregate city counts into total clicks and number of cities per day, area and ad."""
    return city_counts.groupBy(*LEADERBOARD_KEY, "ad_id").agg(
        F.sum("click_count").alias("click_count"), F.count("*").alias("city_count")
    )


def top_ads(area_totals: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most-clicked ads per day and area, breaking ties by id in string order."""
    return top_k(area_totals, k, ["click_count"], "ad_id", "ad_rank", LEADERBOARD_KEY)


def rank_all_ads(area_totals: DataFrame) -> DataFrame:
    """Rank every ad by clicks within its day and area."""
    ranked = rank_all(area_totals, ["click_count"], "ad_id", "ad_rank", LEADERBOARD_KEY)
    return ranked.withColumn("ad_rank", F.col("ad_rank").cast("int"))


def build_area_leaderboards(area_totals: DataFrame, k: int = 3) -> DataFrame:
    """Return one row per day and area, with its top ads as an array (`ads`) and JSON (`top_ads`)."""
    ad = F.struct("ad_id", "click_count").alias("ad")
    sorted_ads = F.sort_array(F.collect_list(F.struct("ad_rank", ad)))
    leaderboards = (
        top_ads(area_totals, k)
        .groupBy(*LEADERBOARD_KEY)
        .agg(sorted_ads["ad"].alias("ads"))
    )
    return leaderboards.withColumn("top_ads", leaderboard_json(F.col("ads")))


def build_daily_documents(leaderboards: DataFrame) -> DataFrame:
    """Combine each day's area leaderboards into one JSON object."""
    return leaderboards.groupBy("click_day").agg(
        F.count("*").alias("area_count"),
        leaderboards_to_json(F.collect_list(F.struct("area", "ads"))).alias(
            "leaderboards"
        ),
    )
