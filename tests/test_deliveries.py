"""Tests that the cost of loading a delivery scales with data size, not file count."""

from __future__ import annotations

from datetime import date

from coverbook.feeds import ENDORSEMENTS
from coverbook.plans import refresh
from coverbook.tables import HISTORY, RAW
from tests.compare import collect_sorted
from tests.datasets import write_landing_file


def test_small_files_are_coalesced_and_json_is_parsed_once(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    landing = tmp_path / "landing"
    ids = range(3 * cores)
    for n in ids:
        write_landing_file(
            landing,
            ENDORSEMENTS,
            "20250701T0100",
            f'[{{"endorsement_id": {n}}}]',
            f"{n}.json",
        )
    write_landing_file(landing, ENDORSEMENTS, "20250702T0100", "[]")
    original_append = refresh.append_nights
    input_files = set()

    def append_spy(warehouse, feed, snapshots, nights):
        input_files.update(snapshots.inputFiles())
        return original_append(warehouse, feed, snapshots, nights)

    monkeypatch.setattr(refresh, "append_nights", append_spy)
    warehouse = refresh.nightly_refresh(
        session,
        str(landing),
        str(tmp_path / "warehouse"),
        date(2025, 7, 2),
        max_deliveries=1,
    )

    raw_files = warehouse.read(RAW[ENDORSEMENTS]).inputFiles()
    assert len(raw_files) <= cores
    assert input_files and input_files.isdisjoint(raw_files)
    assert collect_sorted(warehouse.read(HISTORY[ENDORSEMENTS]), "endorsement_id") == [
        (n,) for n in ids
    ]
