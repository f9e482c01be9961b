"""Tests for atomic, idempotent table writes and the shared folder for intermediate data."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from coverbook.sources import warehouse as warehouse_module
from coverbook.sources.scratch import create_scratch_folder, get_shared_folder
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import Table
from tests.compare import collect_sorted

NOTES_TABLE = Table("notes", {"id": "bigint", "note": "string"})
KEYED_NOTES_TABLE = Table("keyed_notes", NOTES_TABLE.types, key=("id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES_TABLE.schema).coalesce(
        1
    )


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.types.items())
    assert warehouse.read(NOTES_TABLE).isEmpty()


def test_replace_accepts_dataframe_derived_from_same_table(warehouse, notes):
    warehouse.replace(NOTES_TABLE, notes((1, "a")))
    original_df = warehouse.read(NOTES_TABLE)
    warehouse.replace(NOTES_TABLE, original_df.withColumn("id", col("id") + 1))
    assert collect_sorted(
        Warehouse(warehouse.spark, warehouse.root).read(NOTES_TABLE)
    ) == [(2, "a")]
    assert collect_sorted(original_df) == [(1, "a")]
    (unused_folder,) = warehouse.unused_folders()
    assert all(unused_folder in path for path in original_df.inputFiles())


def test_failed_write_leaves_existing_table_intact(spark, warehouse, notes):
    warehouse.replace(NOTES_TABLE, notes((1, "a")))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "if(id = 99, raise_error('x'), 'b') AS note"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(NOTES_TABLE, failing_df)
    assert collect_sorted(warehouse.read(NOTES_TABLE)) == [(1, "a")]


def test_put_slices_overwrites_only_listed_partitions_even_with_no_rows(
    warehouse, notes
):
    warehouse.put_slices(
        NOTES_TABLE, notes((1, "a"), (2, "b"), (3, "c")), col("note"), ["a", "b", "c"]
    )
    for _ in range(2):
        warehouse.put_slices(NOTES_TABLE, notes((4, "a")), col("note"), ["a", "b"])
        assert collect_sorted(warehouse.read(NOTES_TABLE)) == [(3, "c"), (4, "a")]


def test_adopt_registers_external_data_without_copying_or_modifying_it(
    warehouse, notes, tmp_path
):
    source_dir = tmp_path / "source"
    notes((1, "a")).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    warehouse.adopt(NOTES_TABLE, str(source_dir))
    assert not list(Path(warehouse.root).rglob("*.parquet"))

    warehouse.put_slice(NOTES_TABLE, notes((2, "b")), "night")
    warehouse.rewrite(NOTES_TABLE, warehouse.read(NOTES_TABLE))
    assert collect_sorted(warehouse.read(NOTES_TABLE)) == [(1, "a"), (2, "b")]
    assert "night" in warehouse.slices(NOTES_TABLE)
    assert sorted(source_dir.iterdir()) == original_files
    with pytest.raises(ValueError, match="already holds data"):
        warehouse.adopt(NOTES_TABLE, str(source_dir))


def test_upserts_update_and_insert_but_never_delete(warehouse, notes, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 2)
    expected = {}
    batches = [
        {1: "z", None: "z"},
        {None: "y", 2: "y"},
        {2: None},
        {1: "b", 3: "b"},
        {None: "a"},
    ]
    for batch in batches:
        warehouse.patch(KEYED_NOTES_TABLE, notes(*batch.items()))
        expected |= batch
        assert sorted(warehouse.read(KEYED_NOTES_TABLE).collect(), key=str) == sorted(
            notes(*expected.items()).collect(), key=str
        )
    assert len(warehouse.slices(KEYED_NOTES_TABLE)) <= 3


def test_compaction_preserves_deletes_commit_notes_and_markers(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 1)
    warehouse.replace(KEYED_NOTES_TABLE, notes((1, "a"), (2, "b"), (None, "c")))
    warehouse.mark(KEYED_NOTES_TABLE, ["done"])
    for key, remaining_ids in ((None, [(1,), (2,)]), (1, [(2,)])):
        warehouse.patch(
            KEYED_NOTES_TABLE,
            notes((key, "")).withColumn("deleted", lit(True)),
            f"lost {key}",
        )
        assert collect_sorted(warehouse.read(KEYED_NOTES_TABLE), "id") == remaining_ids
        assert warehouse.last_note(
            KEYED_NOTES_TABLE
        ) == f"lost {key}" and "done" in warehouse.slices(KEYED_NOTES_TABLE)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = create_scratch_folder(spark)
    second_path = create_scratch_folder(spark)
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
