"""The city remark: a group's leading cities by share of clicks, as in `A:50.0%,B:33.3%,其他:16.7%`.

Shares are carried as whole tenths of a percent, so the remainder and the labels are exact.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Report label for all cities outside the top N; it means "other".
OTHER_CITIES_LABEL = "其他"
NUM_TOP_CITIES = 2


def share_per_mille(count: Column, total: Column) -> Column:
    """Return `count / total` rounded to tenths of a percent.

    Published reports depend on this order of floating-point operations: 201/400 is 50.2, not 50.3.
    """
    return F.floor(count.cast("double") / total * 1000.0 + 0.5)


def share_percent(count: Column, total: Column) -> Column:
    """Return `count / total` as a percentage rounded to one decimal place."""
    return share_per_mille(count, total) / 10.0


def format_share_label(name: Column, per_mille: Column) -> Column:
    """Format a label such as `A:33.3%`, always with one decimal place."""
    return F.concat(name, F.lit(":"), (per_mille / 10.0).cast("string"), F.lit("%"))


def format_city_remark(
    city_clicks: Column, total: Column, top_n: int = NUM_TOP_CITIES
) -> Column:
    """Format the remark for an array of `(city_name, click_count)` structs with unique names.

    Cities are sorted by rounded share descending, then by name. If there are more than `top_n`
    cities, a final "other" entry holds the remainder up to 100%.
    """
    sort_keys = F.transform(
        city_clicks,
        lambda city: F.struct(
            (-share_per_mille(city.click_count, total)).alias("negated"),
            city.city_name.alias("name"),
        ),
    )
    top_cities = F.slice(F.sort_array(sort_keys), 1, top_n)
    labels = F.transform(
        top_cities, lambda city: format_share_label(city["name"], -city.negated)
    )
    remainder = F.aggregate(
        top_cities, F.lit(1000).cast("bigint"), lambda acc, city: acc + city.negated
    )
    other_label = F.when(
        F.size(city_clicks) > top_n,
        format_share_label(F.lit(OTHER_CITIES_LABEL), remainder),
    )
    return F.concat_ws(",", labels, other_label)


def register_city_ratio(spark: SparkSession, top_n: int = NUM_TOP_CITIES) -> None:
    """Register the city remark as the temporary SQL function `city_ratio`.

    The function takes clicks pre-aggregated by city, so its input stays small even for very large
    groups. Entries with the same city name are summed:

        SELECT key, city_ratio(collect_list(struct(city_name, click_count)))
        FROM (SELECT key, city_name, count(*) AS click_count FROM clicks GROUP BY ALL)
        GROUP BY key
    """

    def sum_clicks_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0L, (total, one) -> total + one.click_count)"

    city_names_sql = "array_distinct(cities.city_name)"
    top_cities_sql = f"""
        slice(sort_array(transform({city_names_sql}, name -> named_struct(
            'negated', -floor(double({sum_clicks_sql("filter(cities, city -> city.city_name = name)")})
                / {sum_clicks_sql("cities")} * 1000D + 0.5D),
            'name', name))), 1, {top_n:d})"""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            city_ratio(cities ARRAY<STRUCT<city_name: STRING, click_count: BIGINT>>)
        RETURNS STRING
        RETURN concat_ws(',',
            transform({top_cities_sql}, top -> concat(top.name, ':', -top.negated / 10D, '%')),
            CASE WHEN size({city_names_sql}) > {top_n:d} THEN concat('{OTHER_CITIES_LABEL}:',
                aggregate({top_cities_sql}, 1000L, (rest, top) -> rest + top.negated) / 10D, '%') END)
    """)
