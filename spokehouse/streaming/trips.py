"""Tables maintained from a stream of trips.

Trips arrive up to a month late and all must be counted. A watermark would drop late trips and delay the latest
results, and without one the state store would grow unbounded. The output table therefore serves as the state, and
each batch overwrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions import ColumnOrName
from spokehouse.functions.keys import normalize_key
from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    shift_time,
    utc_date,
)
from spokehouse.operators.temporal_joins import trailing_summary
from spokehouse.session import union_all
from spokehouse.sources.scratch import prepare_lookup_table, materialize
from spokehouse.sources.table import TableLayout, WriteCheckpoint, Table, distinct_dates
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import (
    get_latest_short_names,
    station_information,
    status_reports,
)
from spokehouse.staging.trips import get_departures
from spokehouse.streaming.batches import start_job

DEPARTURES = "station_departures_sliding"
TRIP_SUPPLY = "trip_supply"
SUPPLY_REPORTS = "trip_supply_reports"
SUPPLY_NAMES = "trip_supply_names"

_MONTHLY_LAYOUT = TableLayout(partition_by="month")


def stream_sliding_departures(
    warehouse: Warehouse, trips: DataFrame, once: bool = False
) -> StreamingQuery:
    """Maintain departure counts per station over one-hour windows that slide every 15 minutes.

    Each batch overwrites the affected month partitions, whose size scales with the number of stations, not trips.
    """
    table = warehouse.table(DEPARTURES, _MONTHLY_LAYOUT).create(
        "station_code string, window_start timestamp, departures bigint, casual_departures bigint, month date"
    )

    def merge_counts(batch: DataFrame, checkpoint: WriteCheckpoint) -> None:
        windowed = batch.groupBy(
            "station_code", window("started_at", "60 minutes", "15 minutes")
        ).agg(
            count("*").alias("departures"),
            expr("count_if(member_casual = 'casual') AS casual_departures"),
        )
        counts = windowed.withColumn("window_start", col("window.start")).drop("window")
        counts = materialize(
            counts.withColumn("month", _truncate_to_month("window_start"))
        )
        affected_months = distinct_dates(counts, "month")
        grouped = (
            table.read(affected_months)
            .unionByName(counts)
            .groupBy("station_code", "window_start", "month")
        )
        totals = grouped.agg(
            *(F.sum(name).alias(name) for name in ("departures", "casual_departures"))
        )
        table.replace_partitions(affected_months, totals, checkpoint)

    stream = get_departures(trips).select("station_code", "started_at", "member_casual")
    return start_job(stream, warehouse, DEPARTURES, merge_counts, once)


def stream_trip_supply(
    warehouse: Warehouse,
    trips: DataFrame,
    status: DataFrame,
    information: DataFrame,
    once: bool = False,
) -> StreamingQuery:
    """Maintain the status report count and minimum available bikes at each trip's start station in the preceding hour.

    The trip, status and information streams may arrive in any order. Reports are matched on their station's latest
    short name, and count only if polled within an hour of `last_reported`. Each batch processes its own trips and
    recomputes the days affected by new reports or by the renaming of a station that has reports.
    """
    names_table = warehouse.table(SUPPLY_NAMES).create(
        "station_id string, ts timestamp, short_name string"
    )
    reports_table = warehouse.table(SUPPLY_REPORTS, _MONTHLY_LAYOUT).create(
        "station_id string, last_reported timestamp, num_bikes_available int, month date"
    )
    supply_table = warehouse.table(
        TRIP_SUPPLY, TableLayout(partition_by="day", rebalance=True, hidden=["day"])
    ).create(
        "trip_id string, station_code string, started_at timestamp, n_reports bigint, min_bikes int, day date"
    )

    def update_supply(batch: DataFrame, checkpoint: WriteCheckpoint) -> None:
        batch = materialize(batch)
        new_trips, changed_reports, new_listings = (
            batch.filter(isnotnull(record_type)).select(f"{record_type}.*")
            for record_type in batch.columns
        )
        reports_table.append(
            changed_reports.distinct().withColumn(
                "month", _truncate_to_month("last_reported")
            ),
            checkpoint,
        )

        latest_names = materialize(
            get_latest_short_names(names_table.read().unionByName(new_listings))
        )
        changed_names = latest_names.drop("ts").subtract(names_table.read().drop("ts"))
        if not changed_names.isEmpty():
            changed_reports = union_all(
                [
                    changed_reports,
                    reports_table.read().join(changed_names, "station_id", "left_semi"),
                ]
            )
        window_bounds = changed_reports.select(
            explode(
                array("last_reported", shift_time("last_reported", SECONDS_PER_HOUR))
            )
        )
        # Collect dates as strings, because a sentinel timestamp plus one hour may exceed Python's maximum date.
        affected_days = distinct_dates(
            new_trips.select("started_at").union(window_bounds),
            utc_date("started_at").cast("string"),
        )

        affected_trips = (
            supply_table.read(affected_days).select(*new_trips.columns).union(new_trips)
        )
        code_lookup = prepare_lookup_table(
            latest_names.select(
                "station_id", normalize_key("short_name").alias("station_code")
            )
        )
        candidate_reports = (
            _read_reports_for_trips(affected_trips, reports_table)
            .join(code_lookup, "station_id")
            .drop("station_id")
            .distinct()
        )
        summary = trailing_summary(
            affected_trips,
            candidate_reports,
            "station_code",
            "started_at",
            "last_reported",
            "num_bikes_available",
        )
        supply = summary.withColumnsRenamed(
            {"n_samples": "n_reports", "lowest": "min_bikes"}
        )
        supply_table.replace_partitions(
            affected_days, supply.withColumn("day", utc_date("started_at")), checkpoint
        )
        names_table.replace(latest_names, checkpoint)

    reports = status_reports(
        status, "station_id", "last_reported", "num_bikes_available"
    ).dropna()
    inputs = {
        "trip": get_departures(trips).select("trip_id", "station_code", "started_at"),
        "report": reports.filter(
            seconds_between("last_reported", "ts") <= SECONDS_PER_HOUR
        ).drop("ts"),
        "listing": station_information(information, "station_id", "short_name"),
    }
    stream = union_all(
        df.select(struct("*").alias(record_type)) for record_type, df in inputs.items()
    )
    return start_job(stream, warehouse, TRIP_SUPPLY, update_supply, once)


def _read_reports_for_trips(trips: DataFrame, reports_table: Table) -> DataFrame:
    """Read stored reports from one hour before the earliest trip start through the latest trip start."""
    window_start = shift_time("started_at", -SECONDS_PER_HOUR)
    window_end = col("started_at")
    start_micros, end_micros, months = trips.agg(
        unix_micros(F.min(window_start)),
        unix_micros(F.max(window_end)),
        array_union(
            collect_set(_truncate_to_month(window_start)),
            collect_set(_truncate_to_month(window_end)),
        ),
    ).first()
    bounds = (
        timestamp_micros(lit(micros).cast("long"))
        for micros in (start_micros, end_micros)
    )
    return reports_table.read(months).filter(col("last_reported").between(*bounds))


def _truncate_to_month(timestamp: ColumnOrName) -> Column:
    return trunc(utc_date(timestamp), "month")
