"""Cast raw actions to typed columns and quarantine the rows that fail to convert."""

from pyspark.sql import DataFrame

from footfall.operators.actions import convert_types, get_unconvertible_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import Source


def run(source: Source, quarantine_path: str) -> DataFrame:
    """Write unconvertible actions to a new quarantine directory and return the rest, typed."""
    actions_df = source.read(ACTIONS)
    get_unconvertible_actions(actions_df).write.parquet(quarantine_path)
    return convert_types(actions_df)
