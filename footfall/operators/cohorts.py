"""Cohort selection: the actions of known users, filtered by date range and age range.

An action counts once for each of its user's records within the age range. Reports carry that
number as a `weight` column, so duplicate user records never cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import is_non_empty
from footfall.operators.conditions import Conditions
from footfall.operators.joins import lookup

Bound = Column | str | int | None

# Age band is the join key between saved documents and users: one band per decade that a bound can
# specify, one for all lower or null ages, and one for all higher ages.
_LOWEST_BAND, _HIGHEST_BAND = -1, 100


def is_within_bounds(value: Column, lower: Bound, upper: Bound) -> Column:
    """Check inclusive bounds, ignoring null bounds. A null value fails any non-null bound."""
    lower, upper = F.lit(lower), F.lit(upper)
    return (lower.isNull() | (value >= lower)) & (upper.isNull() | (value <= upper))


def filter_by_date_range(actions: DataFrame, conditions: Conditions) -> DataFrame:
    """Return the actions whose `action_date`, compared as a string, is within the date range."""
    return actions.filter(
        is_within_bounds(
            F.col("action_date"), conditions.start_date, conditions.end_date
        )
    )


def filter_by_age_range(users: DataFrame, conditions: Conditions) -> DataFrame:
    """Return the user records whose age is within the age range."""
    return users.filter(
        is_within_bounds(F.col("age"), conditions.start_age, conditions.end_age)
    )


def select_cohort_actions(
    actions: DataFrame, users: DataFrame, conditions: Conditions
) -> DataFrame:
    """Return the cohort's rows, with only the action columns."""
    members = filter_by_age_range(users, conditions).select("user_id")
    return lookup(filter_by_date_range(actions, conditions), members, "user_id").select(
        actions.columns
    )


def weight_cohort_actions(
    actions: DataFrame, users: DataFrame, conditions: Conditions, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cohort's actions with a `weight`, once per value of the user columns `by`."""
    members = filter_by_age_range(users, conditions).groupBy("user_id", *by)
    weights = members.agg(F.count("*").alias("weight"))
    return lookup(filter_by_date_range(actions, conditions), weights, "user_id")


def weight_facts_by_document(
    facts: DataFrame,
    users: DataFrame,
    documents: DataFrame,
    user_filter: Column | None = None,
) -> DataFrame:
    """Join each fact to every document that matches it, adding `condition_id` and `weight`.

    `facts` must have `user_id` and `action_date` and should be pre-aggregated. `documents` must be
    parsed; invalid ones match nothing. `user_filter` is an optional extra predicate over user and
    document columns.
    """
    bands = F.sequence(
        F.coalesce(_age_band("start_age"), F.lit(_LOWEST_BAND)),
        F.coalesce(_age_band("end_age"), F.lit(_HIGHEST_BAND)),
    )
    document_bands = documents.filter("is_valid").withColumn("band", F.explode(bands))
    user_band = F.least(
        F.greatest(_age_band("age"), F.lit(_LOWEST_BAND)), F.lit(_HIGHEST_BAND)
    )
    matched_users = lookup(
        users.withColumn("band", user_band), document_bands, "band"
    ).filter(is_within_bounds(F.col("age"), F.col("start_age"), F.col("end_age")))
    if user_filter is not None:
        matched_users = matched_users.filter(user_filter)
    members = matched_users.groupBy(
        "user_id", "condition_id", "start_date", "end_date"
    ).agg(F.count("*").alias("weight"))
    return (
        lookup(facts, members, "user_id")
        .filter(
            is_within_bounds(
                F.col("action_date"), F.col("start_date"), F.col("end_date")
            )
        )
        .drop("start_date", "end_date")
    )


def _age_band(age_column: str) -> Column:
    return F.floor(F.col(age_column) / 10)


def compute_cohort_sizes(
    actions: DataFrame, users: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count actions and distinct users within each document's bounds; null for invalid ones."""
    daily_user_counts = actions.groupBy("user_id", "action_date").count()
    return _sizes(
        weight_facts_by_document(daily_user_counts, users, documents), documents
    )


def compute_filtered_cohort_sizes(
    actions: DataFrame, users: DataFrame, documents: DataFrame
) -> DataFrame:
    """Like `compute_cohort_sizes`, but for valid documents only and applying their list filters.

    Profession and gender filters apply to the user record, and city filters to the action. Keyword
    and category filters apply to the session: at least one of its actions must match, whether or
    not that action is in the cohort.
    """
    documents = documents.filter("is_valid")
    action_counts = actions.groupBy(
        "session_id", "user_id", "action_date", "city_id"
    ).count()
    action_counts = lookup(
        action_counts,
        _match_sessions_to_documents(actions, documents),
        "session_id",
        "left",
    )
    user_filter = _matches_list_filter(
        "professionals", F.col("professional")
    ) & _matches_list_filter("genders", F.col("gender"))
    list_filters = documents.select(
        "condition_id", "cities", "keywords", "category_ids"
    )
    members = lookup(
        weight_facts_by_document(action_counts, users, documents, user_filter),
        list_filters,
        "condition_id",
    )
    members = members.filter(
        _matches_list_filter("cities", F.col("city_id").cast("string"))
    )
    for name in ("keywords", "category_ids"):
        is_matched = F.array_contains(f"{name}_matched", F.col("condition_id"))
        members = members.filter(F.col(name).isNull() | is_matched)
    return _sizes(members, documents).drop("is_valid")


def _matches_list_filter(list_column: str, value: Column) -> Column:
    return F.col(list_column).isNull() | F.array_contains(list_column, value)


def _match_sessions_to_documents(actions: DataFrame, documents: DataFrame) -> DataFrame:
    """Collect, per session, the document ids matched by keyword search and by category click."""
    list_columns = ["keywords", "category_ids"]
    filter_values = documents.unpivot(
        "condition_id", list_columns, "list_name", "listed"
    ).select("condition_id", "list_name", F.explode("listed").alias("value"))
    session_values = (
        actions.filter(is_non_empty("session_id"))
        .selectExpr(
            "session_id",
            "search_keyword AS keywords",
            "string(click_category_id) AS category_ids",
        )
        .unpivot("session_id", list_columns, "list_name", "value")
    )
    matched_ids = [
        F.collect_set(F.when(F.col("list_name") == name, F.col("condition_id"))).alias(
            f"{name}_matched"
        )
        for name in list_columns
    ]
    return (
        lookup(session_values, filter_values, ["list_name", "value"])
        .groupBy("session_id")
        .agg(*matched_ids)
    )


def _sizes(members: DataFrame, documents: DataFrame) -> DataFrame:
    sizes = members.groupBy("condition_id").agg(
        F.sum(F.col("count") * F.col("weight")).alias("action_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    count_columns = (
        F.when(F.col("is_valid"), F.zeroifnull(name)).alias(name)
        for name in ("action_count", "user_count")
    )
    return documents.join(sizes, "condition_id", "left").select(
        "condition_id", "is_valid", *count_columns
    )
