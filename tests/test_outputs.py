"""Tests for published tables, submissions, the run log and the shared folder."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, settings_changed, values
from tillcast import workspace
from tillcast.errors import MissingInputError, TillcastError
from tillcast.plans.benchmark import benchmark_submission
from tillcast.plans.runs import collect_run_logs
from tillcast.sources import files
from tillcast.sources.outputs import Table, read_submission, write_submission
from tillcast.sources.run_log import log_runs, read_run_log

COUNTS_SCHEMA = "key string, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(MissingInputError, match="No table"):
        Table(spark, output).read()


def test_replace_preserves_previous_snapshot_and_unrelated_files(spark, output):
    table = Table(spark, output)
    unrelated_file = Path(output, "notes.txt")
    previous_df = table.replace(spark.range(2))
    unrelated_file.write_text("not ours")
    table.replace(spark.range(5, 6))
    assert values(table.read(), "id") == [5]
    assert sorted(values(previous_df, "id")) == [0, 1]
    assert unrelated_file.exists()


def test_failed_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(1))
    failing_col = F.when(F.col("id") == 90, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(100).select(failing_col.alias("id")))
    assert values(table.read(), "id") == [0]


def test_append_and_merge_are_idempotent_per_batch(spark, output):
    append_table = Table(spark, f"{output}/appended")
    merge_table = Table(spark, f"{output}/merged")
    df = create_df(spark, COUNTS_SCHEMA, [("a", 1)])
    for batch_id in (0, 0, 1, 1):
        append_table.append(df, batch_id)
        merge_table.merge(df, F.col("key"), add_up, batch_id)
    assert values(append_table.read(), "total") == [1, 1]
    assert values(merge_table.read(), "total") == [2]


def test_merge_rewrites_only_changed_partitions(spark, output):
    table = Table(spark, output)
    table.merge(
        create_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 2)]), F.col("key"), add_up
    )
    files_before = table.read(["a"]).inputFiles()
    table.merge(
        create_df(spark, COUNTS_SCHEMA, [("b", 5), ("c", 3)]), F.col("key"), add_up
    )
    assert dict(table.read().collect()) == {"a": 1, "b": 7, "c": 3}
    assert table.read(["a"]).inputFiles() == files_before


def test_appended_rows_can_be_read_by_partition(spark, output):
    table = Table(spark, output)
    for rows in ([("a", 1), ("b", 2)], [("b", 5)]):
        table.append(create_df(spark, COUNTS_SCHEMA, rows), partition=F.col("key"))
    assert sorted(values(table.read(["b"]), "total")) == [2, 5]
    assert table.read().count() == 3


def test_submission_is_sorted_by_id_across_part_files(spark, output):
    rows = [(scoring_id * 7919 % 101 - 50, scoring_id / 3) for scoring_id in range(101)]
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        folder = write_submission(
            create_df(spark, "scoring_id bigint, predicted double", rows), output
        )
    parts = [
        part.read_text().splitlines() for part in sorted(Path(folder).glob("*.csv"))
    ]
    assert len(parts) > 1 and all(part[0] == "Id,Sales" for part in parts)
    lines = [line.split(",") for part in parts for line in part[1:]]
    assert [(int(scoring_id), float(sales)) for scoring_id, sales in lines] == sorted(
        rows
    )


def test_written_benchmark_submission_matches_returned_forecasts(
    spark, awkward, output
):
    forecasts = benchmark_submission(spark, awkward, output=output)
    written = read_submission(spark, f"{output}/submission")
    assert dict(written.collect()) == dict(forecasts.drop("basis").collect())


def test_run_log_appends_records_and_skips_corrupt_files(spark, output):
    assert read_run_log(spark, output).isEmpty()
    log_runs(spark, output, [{"run_name": "first", "metrics": {"rmspe": 12.5}}])
    # Simulate a record truncated by an interrupted write.
    Path(output, "damaged.json").write_text('{"run_name": "lo')
    log_runs(spark, output, [{"run_name": "second"}])
    runs = read_run_log(spark, output).orderBy("logged_at").collect()
    assert [(r.run_name, r.metrics) for r in runs] == [
        ("first", {"rmspe": 12.5}),
        ("second", None),
    ]


def test_collect_run_logs_is_idempotent(spark, awkward, output):
    log_runs(spark, output, [{"run_name": "own run"}])
    collected = collect_run_logs(spark, awkward, run_log=output).toArrow()
    assert_same_rows(collect_run_logs(spark, awkward, run_log=output), collected)
    assert read_run_log(spark, output).count() == collected.num_rows + 1


def test_collect_run_logs_adds_only_new_records_from_updated_file(
    spark, tmp_path, output
):
    log_path = tmp_path / "logs" / "spring" / "runs.json"
    log_path.parent.mkdir(parents=True)
    for text in ('[\n{"name": "a"}\n]', '[\n{"name": "a"},\n{"name": "b"}\n]'):
        log_path.write_text(text)
        runs = collect_run_logs(
            spark, "", source=str(tmp_path / "logs"), run_log=output
        )
    assert dict(runs.select("run_no", "run_name").collect()) == {1: "a", 2: "b"}
    assert runs.count() == 2


def test_materialize_writes_to_shared_folder(spark):
    paths = workspace.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_without_shared_folder_raises(master):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillcastError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    context.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("partition", [None, "key"])
def test_repeated_appends_keep_file_count_bounded(spark, output, partition):
    Table(spark, output).append(
        create_df(spark, COUNTS_SCHEMA, [("a", 0)]), 0, partition and F.col(partition)
    )
    previous_run_files = set(Path(output).rglob("*.parquet"))
    table = Table(spark, output, keeps_versions=3)
    max_file_count = 0
    for batch_id in range(1, 100 if partition else 12):
        table.append(
            create_df(spark, COUNTS_SCHEMA, [("a", batch_id)]),
            batch_id,
            partition and F.col(partition),
        )
        max_file_count = max(max_file_count, len(table.read().inputFiles()))
    assert sorted(values(table.read(), "total")) == list(range(batch_id + 1))
    files_on_disk = set(Path(output).rglob("*.parquet"))
    assert (
        max_file_count <= 11
        and len(files_on_disk) <= 20
        and previous_run_files <= files_on_disk
    )


def test_scratch_tables_are_deleted_on_context_exit_unless_kept(spark):
    with workspace.Scratch(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        retained_df = scratch.keep(scratch.store(spark.range(2)))
    assert not files.exists(spark, temp_df.inputFiles()[0]) and retained_df.count() == 2


def test_materialize_small_writes_files_only_for_large_inputs(spark):
    assert not workspace.materialize_small(spark.range(3)).inputFiles()
    large_df = workspace.materialize_small(spark.range(20_000))
    assert large_df.inputFiles() and large_df.count() == 20_000
