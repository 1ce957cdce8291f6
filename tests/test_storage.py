from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from starcast.plans.features import customer_mean_upsert, model_feature_table
from starcast.session import run_concurrently, create_local_df
from starcast.storage.files import Location
from starcast.storage.scratch import Scratch, scratch_space
from starcast.storage.tables import SummaryTable, Table, VersionLog, ensure_tables
from tests.support import collect_sorted


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


def test_replace_is_atomic_and_preserves_existing_files(spark, folder):
    table = Table(folder)
    unrelated_file = Path(folder.path) / "notes.txt"
    unrelated_file.write_text("mine")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("stopped")).alias("id")
            )
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5
    assert first_version_df.count() == 3
    assert unrelated_file.exists()


def test_append_is_idempotent_per_batch(spark, folder):
    for batch_id in (1, 2, 2, 1, 3):
        Table(folder).append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted(Table(folder).read()) == [(1,), (2,), (3,)]


def test_aggregates_are_correct_after_replays_and_compaction(spark, folder):
    summary_table = SummaryTable(
        folder, ["key"], {"n": F.sum, "last": F.max}, compact_every=3
    )
    for batch_id in (1, 2, 2, 3, 3, 4):
        rows = [
            ("every", 1, batch_id),
            ("every", 1, 0),
            (None if batch_id % 2 else "even", 1, batch_id),
        ]
        summary_table.upsert(
            create_local_df(spark, rows, "key string, n int, last int"), batch_id
        )
    assert collect_sorted(summary_table.read()) == [
        ("even", 2, 4),
        ("every", 8, 4),
        (None, 2, 3),
    ]


def test_tables_are_rebuilt_only_for_new_input(spark, folder):
    def ensure_and_count(fingerprint: str, n_rows: int) -> int:
        return ensure_tables(
            folder, fingerprint, ["numbers"], lambda: {"numbers": spark.range(n_rows)}
        )["numbers"].count()

    assert [
        ensure_and_count("monday", 1),
        ensure_and_count("monday", 2),
        ensure_and_count("tuesday", 3),
    ] == [1, 1, 3]


def test_create_json_does_not_overwrite_existing_file(folder):
    (folder / "note.json").create_json({"é": 0.1})
    with pytest.raises(FileExistsError):
        (folder / "note.json").create_json({})
    assert (folder / "note.json").read_json() == {"é": 0.1}


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    other_scratch = Scratch(spark)
    with scratch_space(spark) as scratch:
        assert scratch.store(spark.range(4)).count() == 4
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.folder.path.startswith(checkpoint_dir)
    assert other_scratch.folder.exists() and not scratch.folder.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=sc))


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            run_concurrently(
                spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
            )
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_read_after_many_appends_needs_few_files_and_existence_checks(
    spark, folder, monkeypatch
):
    table = Table(folder)
    exists_calls = []
    original_exists = Location.exists
    for batch_id in range(200):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    df = table.read()
    assert collect_sorted(df) == [(batch_id,) for batch_id in range(200)]
    assert len(df.inputFiles()) == 4
    assert len(exists_calls) < 20


def test_job_with_output_dir_cleans_up_scratch(spark, small_dir, tmp_path, monkeypatch):
    instances, original_init = [], Scratch.__init__
    monkeypatch.setattr(
        Scratch,
        "__init__",
        lambda scratch, session: instances.append(scratch)
        or original_init(scratch, session),
    )
    assert model_feature_table(spark, small_dir, str(tmp_path)).count() > 0
    assert instances and not any(scratch.folder.exists() for scratch in instances)


def test_rerunning_completed_upsert_is_idempotent(spark, small_dir, folder):
    merged = collect_sorted(customer_mean_upsert(spark, small_dir, folder.path))
    assert collect_sorted(customer_mean_upsert(spark, small_dir, folder.path)) == merged
    assert VersionLog(folder / "customer_means").count() == 2
