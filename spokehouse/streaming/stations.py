"""Station tables maintained from a stream of status documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.times import micros_to_date, utc_date
from spokehouse.operators.merge import greatest_per_key
from spokehouse.operators.sequences import with_previous
from spokehouse.session import union_all
from spokehouse.sources.datasets import ensure_parallelism
from spokehouse.sources.scratch import prepare_lookup_table, materialize
from spokehouse.sources.table import TableLayout, WriteCheckpoint, Table
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import readings_by_feed_id, status_reports
from spokehouse.streaming.batches import start_job

LATEST_STATUS = "station_latest_status"
EMPTY_ALERTS = "station_empty_alerts"
ALERT_READINGS = "station_alert_readings"
ALERT_STATES = "station_alert_states"

_DAILY_LAYOUT = TableLayout(partition_by="day", rebalance=True, hidden=["day"])

# Column order matters: it is the sort order used to select the latest report.
_LATEST_COLUMNS = "last_reported timestamp, ts timestamp, num_bikes_available int, num_docks_available int, is_renting boolean"


def stream_latest_status(
    warehouse: Warehouse, documents: DataFrame, once: bool = False
) -> StreamingQuery:
    """Upsert the latest report for each station, ordering by `last_reported` first.

    Taking the maximum row is idempotent and order-independent, so late or duplicate snapshots are safe.
    """
    table = warehouse.table(LATEST_STATUS).create(
        f"station_id string, {_LATEST_COLUMNS}"
    )

    def upsert_batch(batch: DataFrame, checkpoint: WriteCheckpoint) -> None:
        existing = table.read()
        reports = status_reports(
            ensure_parallelism(batch), *existing.drop("ts").columns
        )
        table.replace(
            greatest_per_key(
                existing.unionByName(reports), ["station_id"], existing.columns[1:]
            ),
            checkpoint,
        )

    return start_job(documents, warehouse, LATEST_STATUS, upsert_batch, once)


def stream_empty_alerts(
    warehouse: Warehouse, documents: DataFrame, once: bool = False
) -> StreamingQuery:
    """Emit an 'empty' alert when a station runs out of bikes, and a 'cleared' alert when bikes are available again.

    Readings are persisted, and each batch recomputes alerts from its earliest reading onward. For in-order snapshots
    this covers only the batch; a late or split snapshot also corrects subsequent alerts. The result is therefore
    independent of batch boundaries. Work is partitioned by station and day.
    """
    readings = warehouse.table(ALERT_READINGS, _DAILY_LAYOUT).create(
        "station_id string, ts timestamp, bikes int, day date"
    )
    states = warehouse.table(ALERT_STATES).create(
        "station_id string, is_empty boolean, before_micros bigint"
    )
    alerts = warehouse.table(EMPTY_ALERTS, _DAILY_LAYOUT)
    alerts.create("station_id string, ts timestamp, alert string, bikes int, day date")

    def update_alerts(batch: DataFrame, checkpoint: WriteCheckpoint) -> None:
        new_readings = materialize(
            readings_by_feed_id(ensure_parallelism(batch)).withColumn(
                "day", utc_date("ts")
            )
        )
        if (
            start_micros := new_readings.agg(F.min(unix_micros("ts"))).first()[0]
        ) is None:
            return
        combined = _read_time_range(readings, start_micros).unionByName(new_readings)
        deduplicated = combined.groupBy("station_id", "ts", "day").agg(
            F.min("bikes").alias("bikes")
        )
        lagged = with_previous(deduplicated, ["station_id"], ["ts"], ["bikes"])
        lagged = lagged.join(
            prepare_lookup_table(
                _move_states_before(start_micros, states, alerts, new_readings)
            ),
            "station_id",
        )
        transitions = lagged.filter(
            "(bikes = 0) != coalesce(previous.bikes = 0, is_empty)"
        )
        new_alerts = transitions.selectExpr(
            "station_id",
            "ts",
            "IF(bikes = 0, 'empty', 'cleared') AS alert",
            "bikes",
            "day",
        )

        first_day = micros_to_date(start_micros)
        prior_alerts = alerts.read([first_day]).filter(
            col("ts") < _timestamp_literal(start_micros)
        )
        readings.append(new_readings, checkpoint)
        alerts.replace_partitions(
            [day for day in alerts.dates() if day >= first_day],
            prior_alerts.union(new_alerts),
            checkpoint,
        )

    return start_job(documents, warehouse, EMPTY_ALERTS, update_alerts, once)


def _move_states_before(
    target_micros: int, states: Table, alerts: Table, readings: DataFrame
) -> DataFrame:
    """Roll each station's stored state to just before `target_micros`, and return `station_id` and `is_empty`.

    Alerts alternate, so each one between the stored and target timestamps toggles the state, in either direction.
    """
    stored_micros = (
        states.read()
        .agg(coalesce(F.max("before_micros"), lit(target_micros)))
        .first()[0]
    )
    toggles = [
        states.read().selectExpr("station_id", "is_empty AS flips"),
        _read_time_range(alerts, *sorted([stored_micros, target_micros])).selectExpr(
            "station_id", "true AS flips"
        ),
        readings.selectExpr("station_id", "false AS flips"),
    ]
    updated_states = (
        union_all(toggles)
        .groupBy("station_id")
        .agg(expr("count_if(flips) % 2 = 1 AS is_empty"))
    )
    states.replace(
        updated_states.withColumn("before_micros", lit(target_micros).cast("bigint"))
    )
    return states.read().drop("before_micros")


def _read_time_range(
    table: Table, start_micros: int, end_micros: int | None = None
) -> DataFrame:
    """Read rows with `ts` in [start_micros, end_micros), listing files only in the matching day partitions."""
    days, is_before_end = [
        day for day in table.dates() if day >= micros_to_date(start_micros)
    ], lit(True)
    if end_micros is not None:
        days, is_before_end = [
            day for day in days if day <= micros_to_date(end_micros)
        ], col("ts") < _timestamp_literal(end_micros)
    return table.read(days).filter(
        (col("ts") >= _timestamp_literal(start_micros)) & is_before_end
    )


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))
