"""Order-dependent operations per key, partitioned into time slices to limit skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_HOUR, floor_time
from footfall.operators.joins import lookup


def with_next_value(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add `next_<value_col>`: the key's next value, ordered by time and value; null on its last row.

    `df` must be unique on key, time and value, none of them null. The lead is computed within each
    time slice; only the first and last row of each slice go through a window over the whole key.
    """
    next_col = f"next_{value_col}"
    slice_window = Window.partitionBy(key_col, "_slice").orderBy(time_col, value_col)
    with_lead = df.withColumn(
        "_slice", floor_time(time_col, slice_seconds)
    ).withColumns(
        {
            next_col: F.lead(value_col).over(slice_window),
            "_place": F.row_number().over(slice_window),
        }
    )
    is_last_in_slice = F.col(next_col).isNull()
    last_rows = (
        with_lead.filter(is_last_in_slice | (F.col("_place") == 1))
        .withColumn(
            "_later",
            F.lead(value_col).over(
                Window.partitionBy(key_col).orderBy(time_col, value_col)
            ),
        )
        .filter(is_last_in_slice)
        .withColumn(next_col, F.col("_later"))
    )
    columns = [*df.columns, next_col]
    return (
        with_lead.filter(~is_last_in_slice)
        .select(columns)
        .union(last_rows.select(columns))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    value_col: str,
    horizon_seconds: int,
) -> DataFrame:
    """Join each probe row to `value_col` of its key's latest event in the last `horizon_seconds`.

    Both sides need a timestamp column `at`. Probe timestamps must be whole seconds and unique per
    key. The lookback is inclusive at both ends, ties on time resolve to the smallest value, and
    unmatched probes are dropped. Events are deduplicated to one per second and slices are one
    horizon long, so a task sorts at most two rows per second of the horizon for any key.
    """
    micros = F.unix_micros("at")
    epoch_second = F.ceil(micros / 1_000_000)
    slice_id = F.floor(epoch_second / horizon_seconds)
    # Replicate each event to the start of the next slice, whose early probes may still match it.
    slice_positions = F.array(
        F.struct(slice_id.alias("_slice"), epoch_second.alias("_second")),
        F.struct(
            (slice_id + 1).alias("_slice"), F.lit(None).cast("bigint").alias("_second")
        ),
    )
    latest_first_key = F.struct((-micros).alias("negated_micros"), value_col)
    sliced_probes = probes.withColumns({"_slice": slice_id, "_second": epoch_second})
    sliced_events = events.select(
        *join_keys, latest_first_key.alias("_event"), F.inline(slice_positions)
    )
    deduplicated_events = (
        lookup(sliced_events, sliced_probes, [*join_keys, "_slice"], "left_semi")
        .groupBy(*join_keys, "_slice", "_second")
        .agg(F.min("_event").alias("_event"))
    )
    is_probe = F.col("at").isNotNull()
    forward_fill_window = (
        Window.partitionBy(*join_keys, "_slice")
        .orderBy(F.asc_nulls_first("_second"), is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_probes.unionByName(deduplicated_events, allowMissingColumns=True)
        .withColumn(
            "_event", F.last("_event", ignorenulls=True).over(forward_fill_window)
        )
        .filter(
            is_probe
            & (micros + F.col("_event.negated_micros") <= horizon_seconds * 1_000_000)
        )
        .select(*probes.columns, f"_event.{value_col}")
    )
