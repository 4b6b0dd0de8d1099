"""Two-way sync between the served blacklist and the ad store's bans.

Changes are published only after they are committed, with the store version recorded as a receipt.
Any other difference in the served set is therefore a direct edit, and a replay cannot restore a
lifted ban.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.store_keys import BLACKLIST_SET
from footfall.operators.serving import to_blacklist_entries
from footfall.sinks.keyed import KeyedStore, Snapshot
from footfall.sinks.serving import ServingStore
from footfall.streaming.staff_edits import BAN_CHANGES, read_active_bans


@dataclass(frozen=True)
class ServedBlacklist:
    """The copy of an ad store's blacklist that is published to a serving store."""

    store: KeyedStore
    serving: ServingStore

    def members(self) -> DataFrame:
        """Return the `user_id` of every user currently on the served blacklist."""
        return self.serving.members(self.store.spark, BLACKLIST_SET).toDF("user_id")

    def direct_changes(self, snapshot: Snapshot) -> DataFrame:
        """Return users directly added to (`banned` is true) or removed from the served set."""
        served_users = self.members().withColumn("served", F.lit(True))
        joined = served_users.join(read_active_bans(snapshot), "user_id", "full")
        mismatched = joined.filter("served IS NULL OR blocked_from IS NULL")
        return mismatched.select("user_id", F.isnotnull("served").alias("banned"))

    def deliver(self, everything: bool = False) -> None:
        """Publish the changes since the last published version.

        Publishes all bans if there is no such version or `everything` is set.
        """
        version = self.store.version()
        published_version = self.serving.receipt()
        if version is None or (version == published_version and not everything):
            return
        snapshot = self.store.snapshot()
        changes = snapshot.read(BAN_CHANGES)
        banned_users = read_active_bans(snapshot)
        if (
            published_version is not None
            and published_version < version
            and not everything
        ):
            changes = changes.filter(F.col("changed_in") > published_version)
            banned_users = changes.filter("blocked_from IS NOT NULL")
        unbanned_users = changes.filter("blocked_from IS NULL")
        self.serving.put(
            to_blacklist_entries(banned_users),
            to_blacklist_entries(unbanned_users),
            version,
        )

    def history(self) -> DataFrame:
        """Return every user ever banned, with their `still_banned` flag and `lift_count`."""
        ban_changes = self.store.read(BAN_CHANGES).filter("ever_banned")
        served_users = self.members().withColumn("still_banned", F.lit(True))
        users = served_users.join(ban_changes, "user_id", "full").select(
            *served_users.columns, "lift_count"
        )
        return users.fillna({"still_banned": False, "lift_count": 0})
