"""Tests that table writes are safe to rerun and tolerate a failure at any step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import (
    get_file_mtimes,
    simulate_interrupted_overwrite,
    collect_sorted_rows,
    table,
)
from wattloom import SavedTable
from wattloom.parallel import run_concurrently
from wattloom.sources.files import Folder, new_scratch_folder, scratch_scope
from wattloom.sources.saved_tables import AppendOnlyLog, UnfinishedWriteError
from wattloom.sources.versions import VersionStore

SPARK_ERRORS = (PySparkException, Py4JJavaError)
EXISTING_ROWS = [(1, 10), (2, 20), (11, 30)]


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before(step: int) -> Iterator[None]:
    """Allow the first `step` file system and catalog operations, then simulate a job failure."""
    step_counter = count()

    def inject_failure(func: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            if next(step_counter) >= step:
                raise SimulatedJobFailure
            return func(*args, **kwargs)

        return wrapper

    folder_methods = [
        (Folder, "create"),
        (Folder, "write_text"),
        (Folder, "remove"),
        (Folder, "rename"),
    ]
    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedJobFailure):
        for cls, name in [
            *folder_methods,
            (DataFrameWriter, "parquet"),
            (SparkSession, "sql"),
        ]:
            patch.setattr(cls, name, inject_failure(getattr(cls, name)))
        yield


@pytest.fixture
def rows(spark):
    return lambda *rows: table(spark, "day bigint, value int", rows)


@pytest.fixture
def saved(spark, tmp_path, rows):
    saved = SavedTable(spark, str(tmp_path), "day")
    saved.replace(rows(*EXISTING_ROWS))
    return saved


def test_replace_accepts_dataframe_derived_from_same_table(saved):
    before_df = saved.read()
    after_df = saved.replace(
        before_df.where("day > 1").selectExpr("day", "value + 1 AS value")
    )
    assert after_df.dtypes == before_df.dtypes == [("day", "bigint"), ("value", "int")]
    assert collect_sorted_rows(after_df) == [(2, 21), (11, 31)]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_direct_read_after_rerun_returns_current_rows_or_raises(
    spark, tmp_path, rows, partition_by
):
    path = f"{tmp_path}/it's 100% odd"
    SavedTable(spark, path, partition_by, name="daily_values").replace(
        rows((5, 1), (1, 1))
    )
    assert (
        collect_sorted_rows(spark.read.parquet(path), "day", "value")
        == [(1, 1), (5, 1)]
        and pq.read_table(path).num_rows == 2
    )
    (saved := SavedTable(spark, path, partition_by, name="daily_values")).replace(
        rows((5, 2), (2, 2))
    )
    for df in (
        spark.sql("SELECT * FROM daily_values"),
        spark.read.parquet(saved.versions[-1].path),
    ):
        assert (sorted(df.columns), collect_sorted_rows(df, "day", "value")) == (
            ["day", "value"],
            [(2, 2), (5, 2)],
        )
    with pytest.raises(SPARK_ERRORS):
        spark.read.parquet(path).collect()
    with pytest.raises(pa.ArrowInvalid):
        pq.read_table(path)


@pytest.mark.parametrize(
    "partition_by, replaced", [(None, None), ("day", None), ("day", [1, 2, 3])]
)
def test_replace_is_atomic_on_failure_at_any_step(
    spark, tmp_path, rows, partition_by, replaced
):
    new_rows = [(1, 0), (3, 0), *(EXISTING_ROWS[2:] if replaced else [])]
    outcomes = []
    is_done = False
    while not is_done:
        path = f"{tmp_path}/{len(outcomes)}"
        SavedTable(spark, path, partition_by).replace(rows(*EXISTING_ROWS))
        reopened_table = SavedTable(spark, path, partition_by)
        with stopping_before(len(outcomes)):
            (
                reopened_table.replace_partitions(rows(*new_rows[:2]), replaced)
                if replaced
                else reopened_table.replace(rows(*new_rows))
            )
            is_done = True
        for read, source in (
            (spark.table, reopened_table.name),
            (spark.read.parquet, path),
        ):
            with suppress(*SPARK_ERRORS):
                assert collect_sorted_rows(read(source), "day", "value") in (
                    EXISTING_ROWS,
                    new_rows,
                )
        outcomes.append(collect_sorted_rows(SavedTable(spark, path).read()))
    n_old = outcomes.count(EXISTING_ROWS)
    assert 2 < n_old < len(outcomes) - 2 and outcomes == [EXISTING_ROWS] * n_old + [
        new_rows
    ] * (len(outcomes) - n_old)


def test_later_runs_do_not_modify_existing_files(spark, saved, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    original_mtimes = get_file_mtimes(tmp_path)
    reopened_table = SavedTable(spark, saved.path, "day")
    for value in (11, 12):
        reopened_table.overwrite_partitions(rows((1, value)))
    reopened_table.replace_partitions(rows(), [11])
    assert (
        collect_sorted_rows(reopened_table.read()),
        reopened_table.superseded_folders(),
    ) == ([(1, 12), (2, 20)], [])
    reopened_table.replace(rows((7, 7)))
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert reopened_table.superseded_folders() == [f"{tmp_path}/version-000001"]


def test_same_run_overwrites_partitions_in_place(spark, saved, rows):
    saved.overwrite_partitions(rows((2, 21), (3, 40)))
    expected = [(1, 10), (2, 21), (3, 40), (11, 30)]
    assert (
        collect_sorted_rows(spark.read.parquet(saved.path), "day", "value") == expected
    )
    assert collect_sorted_rows(spark.table(saved.name), "day", "value") == expected


def test_read_raises_after_interrupted_commit_until_partitions_are_rewritten(
    spark, saved, rows
):
    saved.overwrite_partitions(rows((1, 11)))
    simulate_interrupted_overwrite(saved, rows((2, 21), (3, 40)), "day")
    reopened_table = SavedTable(spark, saved.path, "day")
    for valid_partitions, repair_row in (({1, 11}, (2, 21)), ({1, 2, 11}, (3, 40))):
        with pytest.raises(UnfinishedWriteError):
            reopened_table.read()
        assert (
            reopened_table.partitions() == valid_partitions
            and not spark.catalog.tableExists(saved.name)
        )
        reopened_table.overwrite_partitions(rows(repair_row))
    assert collect_sorted_rows(spark.table(saved.name), "day", "value") == [
        (1, 11),
        (2, 21),
        (3, 40),
        (11, 30),
    ]


def test_direct_read_raises_after_partial_overwrite(spark, saved, rows, monkeypatch):
    def commit_one_partition_then_fail(*_, **__) -> None:
        pq.write_table(
            pa.table({"value": pa.array([11], "int32")}),
            next(Path(saved.path).rglob("day=1/*.parquet")),
        )
        raise SimulatedJobFailure

    monkeypatch.setattr(DataFrameWriter, "parquet", commit_one_partition_then_fail)
    with pytest.raises(SimulatedJobFailure):
        saved.overwrite_partitions(rows((1, 11), (2, 21)))
    with pytest.raises(SPARK_ERRORS):
        spark.read.parquet(saved.path).where("day = 2").collect()
    with pytest.raises(pa.ArrowInvalid):
        pq.read_table(saved.path)


def test_overwrite_interrupted_before_commit_preserves_existing_rows(
    spark, saved, rows
):
    simulate_interrupted_overwrite(saved, rows((2, 21)), "day", is_complete=False)
    assert collect_sorted_rows(SavedTable(spark, saved.path).read()) == EXISTING_ROWS


def test_missing_catalog_entry_is_restored_from_storage(spark, saved, rows):
    SavedTable(spark, saved.path, "day").replace_partitions(rows((3, 40)), [1, 3])
    spark.sql(f"DROP TABLE {saved.name}")
    assert collect_sorted_rows(SavedTable(spark, saved.path).read([1, 2, 3])) == [
        (2, 20),
        (3, 40),
    ]


def test_name_collision_raises_without_dropping_existing_table(spark, tmp_path, rows):
    rows(*EXISTING_ROWS).write.option("path", f"{tmp_path}/theirs").saveAsTable("taken")
    with pytest.raises(ValueError, match="another table"):
        SavedTable(spark, f"{tmp_path}/ours", name="taken").replace(rows())
    assert collect_sorted_rows(spark.table("taken")) == EXISTING_ROWS


@pytest.mark.parametrize(
    "write",
    [SavedTable.overwrite_partitions, lambda t, rows: t.replace_partitions(rows, [1])],
)
def test_storage_stays_bounded_over_many_batches(saved, rows, tmp_path, write):
    path_counts = []
    for batch in range(8):
        write(saved, rows((1, batch)))
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert len(set(path_counts)) == 1 and collect_sorted_rows(saved.read()) == [
        (1, 7),
        *EXISTING_ROWS[1:],
    ]


@pytest.mark.parametrize("write", [SavedTable.replace, SavedTable.overwrite_partitions])
def test_failed_write_leaves_table_unchanged(saved, write):
    with pytest.raises(SPARK_ERRORS, match="lost"):
        write(
            saved,
            saved.read().selectExpr(
                "day", "if(day = 2, raise_error('lost'), value) AS value"
            ),
        )
    assert collect_sorted_rows(saved.read()) == EXISTING_ROWS


def test_partitions_can_be_replaced_and_emptied(saved, rows):
    saved.replace_partitions(rows((3, 40)), [1, 3])
    assert (collect_sorted_rows(saved.read()), saved.partitions()) == (
        [(2, 20), (3, 40), (11, 30)],
        {2, 3, 11},
    )
    assert saved.changed_since(saved.versions[0].number) == {1, 3}
    with pytest.raises(SPARK_ERRORS, match="not being replaced"):
        saved.replace_partitions(rows((2, 0)), [3])


def test_schema_evolution_applies_defaults_and_rejects_dropped_columns(
    spark, saved, rows
):
    saved.replace_partitions(
        rows((3, 40)).selectExpr("*", "float(NULL) AS `new-1`"), [3], {"new-1": "0"}
    )
    assert collect_sorted_rows(spark.table(saved.name), "day", "new-1") == [
        (1, 0),
        (2, 0),
        (3, None),
        (11, 0),
    ]
    assert saved.read().where("`new-1` = 0").count() == 3
    with pytest.raises(ValueError, match="lack columns"):
        saved.overwrite_partitions(rows((4, 50)))


def test_compaction_produces_single_parquet_directory_and_preserves_properties(
    saved, rows
):
    saved.replace_partitions(rows((3, 40)), [1, 3], unit="kWh")
    assert sorted(pq.read_table(saved.compact())["value"].to_pylist()) == [20, 30, 40]
    assert (len(saved.versions), saved.properties) == (1, {"unit": "kWh"})


def test_empty_table_preserves_schema(saved, rows):
    empty_df = saved.replace(rows())
    assert (empty_df.dtypes, empty_df.count()) == (
        [("day", "bigint"), ("value", "int")],
        0,
    )


def test_reading_uncommitted_table_raises_file_not_found(spark, tmp_path):
    VersionStore(spark, str(tmp_path)).begin()
    with pytest.raises(FileNotFoundError):
        SavedTable(spark, str(tmp_path)).read()


def test_log_append_is_idempotent_per_entry(spark, tmp_path, rows):
    AppendOnlyLog(spark, str(tmp_path)).create_if_absent(rows().schema)
    for entry_id in (1, 11, 1, None):
        AppendOnlyLog(spark, str(tmp_path)).append(rows((2, entry_id)), entry_id)
    assert collect_sorted_rows(AppendOnlyLog(spark, str(tmp_path)).read()) == [
        (2, None),
        (2, 1),
        (2, 11),
    ]


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    def make_scratch_folder(_=None) -> Folder:
        return Folder(spark, new_scratch_folder(spark, "test").removesuffix("/rows"))

    unscoped_folder = make_scratch_folder()
    with scratch_scope():
        scoped_folders = [
            make_scratch_folder(),
            *run_concurrently(spark, range(2), make_scratch_folder).values(),
        ]
    assert unscoped_folder.holds() and not any(
        folder.holds() for folder in scoped_folders
    )
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()
