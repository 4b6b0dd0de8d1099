"""Key and hash field formats of the key-value serving store.

Fields are concatenated without escaping, so they cannot always be parsed back. All processing
therefore uses typed columns, and these strings are built only at the serving store boundary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import parse_unsigned_int
from footfall.functions.times import exact_date

# Key names and separators that consumers of the serving store depend on.
COUNTERS_HASH_PREFIX = "user_click_ad:"
CITY_COUNTS_HASH = "day_area_city_ad_count"
LEADERBOARDS_HASH_PREFIX = "area_ads_top3:"
BLACKLIST_SET = "blacklist"
COUNTER_SEPARATOR = "_"
CITY_COUNT_SEPARATOR = ":"


def _click_day_string() -> Column:
    return F.col("click_day").cast("string")


def counter_key() -> Column:
    """`user_click_ad:<day>`."""
    return F.concat(F.lit(COUNTERS_HASH_PREFIX), _click_day_string())


def counter_field() -> Column:
    """Build the counter hash field, `<user>_<ad>`."""
    return F.concat_ws(COUNTER_SEPARATOR, "user_id", "ad_id")


def city_count_field() -> Column:
    """Build the city count hash field, `<day>:<area>:<city>:<ad>`."""
    return F.concat_ws(
        CITY_COUNT_SEPARATOR, _click_day_string(), "area", "city", "ad_id"
    )


def leaderboard_key() -> Column:
    """Build the leaderboard hash key, `area_ads_top3:<day>`."""
    return F.concat(F.lit(LEADERBOARDS_HASH_PREFIX), _click_day_string())


def parse_counter_day() -> Column:
    """Parse the date from `store_key`, or return null if it is not a valid counter key."""
    key = F.col("store_key")
    date_str = F.substr(key, F.lit(len(COUNTERS_HASH_PREFIX) + 1))
    return F.when(key.startswith(COUNTERS_HASH_PREFIX), exact_date(date_str))


def parse_stored_count() -> Column:
    """Parse `store_value` as a count, or return null if it is not 1 to 15 digits."""
    return parse_unsigned_int("store_value", 15)
