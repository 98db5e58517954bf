"""Test station history built from synthetic out-of-order deliveries against a sequential replay."""

from itertools import groupby
from random import Random

from spokehouse.functions.times import utc_datetime
from spokehouse.session import create_small_dataframe
from spokehouse.sources.datasets import SCHEMAS
from spokehouse.vault.history import HISTORY
from spokehouse.vault.repairs import (
    REPAIRS,
    read_history_with_repairs,
    merge_deliveries,
)
from tests.support.compare import collect_sorted_rows
from tests.support.conditions import dying_before_commit
from tests.support.inputs import make_document


def reference_versions(observations: list[tuple]) -> list[tuple]:
    """Return (valid_from, name) for each version, breaking timestamp ties by the greatest name (nulls sort lowest)."""
    names_by_ts = dict(
        sorted(
            observations, key=lambda observation: (observation[0], observation[1] or "")
        )
    )
    return [
        next(group)
        for _, group in groupby(names_by_ts.items(), lambda observation: observation[1])
    ]


def test_repairs_and_history_match_replay_across_batches_crashes_and_reruns(
    spark, warehouse
):
    random = Random(4)
    deliveries = []
    observations_by_code = {code: [] for code in "ABC"}
    repairs = []
    arrivals = sorted(
        (utc_datetime(2024, 2, random.randint(1, 20)), delivery_id)
        for delivery_id in random.sample(range(99), 45)
    )
    for arrived_at, delivery_id in arrivals:
        ts = utc_datetime(2024, 1, random.randint(1, 25))
        stations = [
            (random.choice("ABC"), random.choice(["Quay", "Quay", "Dock", None]))
            for _ in range(3)
        ]
        for code, observations in observations_by_code.items():
            previous_versions = reference_versions(observations)
            observations += [
                (ts, name) for station_code, name in stations if station_code == code
            ]
            if reference_versions(observations) != previous_versions and any(
                prior_delivery[2] > ts for prior_delivery in deliveries
            ):
                repairs.append((delivery_id, code, ts))
        doc = make_document(
            *({"short_name": code.lower(), "name": name} for code, name in stations)
        )
        deliveries.append((delivery_id, arrived_at, ts, doc))

    initial_df, full_df = (
        create_small_dataframe(spark, deliveries[:n], SCHEMAS["information_deliveries"])
        for n in (19, 45)
    )
    merge_deliveries(warehouse, initial_df)
    with dying_before_commit(warehouse.table(HISTORY)):
        merge_deliveries(warehouse, full_df)
    for _ in range(2):
        merge_deliveries(warehouse, full_df)

    expected = []
    for code, observations in observations_by_code.items():
        versions = reference_versions(observations)
        for version_no, ((valid_from, name), (valid_to, _)) in enumerate(
            zip(versions, [*versions[1:], (None, None)]), 1
        ):
            repaired_by = [
                delivery_id
                for delivery_id, station_code, ts in repairs
                if station_code == code
                and valid_from <= ts
                and (valid_to is None or ts < valid_to)
            ]
            expected.append(
                (code, version_no, valid_from, valid_to, name, sorted(repaired_by))
            )
    assert collect_sorted_rows(warehouse.read(REPAIRS)) == sorted(repairs)
    columns = (
        "station_code",
        "version_no",
        "valid_from",
        "valid_to",
        "name",
        "repaired_by",
    )
    assert (
        collect_sorted_rows(read_history_with_repairs(warehouse), *columns) == expected
    )
