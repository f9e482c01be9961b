"""Test that refresh steps avoid unnecessary shuffles and file writes."""

from __future__ import annotations

from datetime import datetime

from coverbook.operators.joins import split_orphans
from coverbook.sources.archive import restore_json_files
from coverbook.sources.dataset import Dataset
from tests.compare import collect_sorted
from tests.datasets import write_dataset


def test_split_orphans_avoids_shuffle_when_missing_keys_exceed_broadcast_threshold(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    valid, orphans = split_orphans(session.range(100), session.range(60), "id")
    assert collect_sorted(valid) == [(n,) for n in range(60)]
    assert collect_sorted(orphans) == [(n,) for n in range(60, 100)]
    valid.union(orphans).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_each_archived_file_is_restored_as_a_single_file(spark, tmp_path):
    files = [(f"{n}.json", datetime(2025, 7, 1), f"[{n}]") for n in range(3)]
    archive = Dataset(spark, write_dataset(tmp_path / "data", json_files=files))
    restore_json_files(archive.json_files(), str(tmp_path / "landing"))
    (delivery_dir,) = (tmp_path / "landing" / "feed=endorsements").iterdir()
    contents = sorted(file.read_bytes().strip() for file in delivery_dir.iterdir())
    assert contents == [b"[0]", b"[1]", b"[2]"]
