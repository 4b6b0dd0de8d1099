"""Leaderboards as compact JSON: single-key objects in rank order, like `[{"4":9},{"1":7}]`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_single_entry_maps(ads: Column) -> Column:
    return F.transform(ads, lambda ad: F.create_map(ad.ad_id, ad.click_count))


def leaderboard_json(ads: Column) -> Column:
    """Serialize a ranked array of `(ad_id, click_count)` structs to JSON."""
    return F.to_json(_to_single_entry_maps(ads))


def leaderboards_to_json(leaderboards: Column) -> Column:
    """Serialize an array of `(area, ads)` structs to a JSON object keyed and sorted by area."""
    entries = F.transform(
        F.sort_array(leaderboards),
        lambda entry: F.struct(entry.area, _to_single_entry_maps(entry.ads)),
    )
    return F.to_json(F.map_from_entries(entries))
