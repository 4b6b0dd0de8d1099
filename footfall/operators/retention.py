"""Daily user retention by first-visit cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import exact_date


def compute_daily_retention(actions: DataFrame) -> DataFrame:
    """Group users into cohorts by first active day and compute each cohort's daily retention."""
    # Each user's set is bounded by the number of calendar days, regardless of their action count.
    user_active_days = (
        actions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(exact_date("action_date")).alias("days"))
    )
    cohort_activity = (
        user_active_days.select(
            F.array_min("days").alias("first_day"), F.explode("days").alias("day")
        )
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active on their first day, so a cohort's maximum daily count is its size.
    with_cohort_size = cohort_activity.withColumn(
        "group_size", F.max("active_users").over(Window.partitionBy("first_day"))
    )
    return with_cohort_size.withColumn(
        "retention_rate", F.col("active_users") / F.col("group_size")
    )
