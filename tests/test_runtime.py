"""Tests for the shared folder and the intermediate results stored in it."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tripmart import runtime


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_work_folders_are_unique_and_under_configured_shared_folder():
    session = make_stub_session(
        "yarn", {runtime.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    first = runtime.work_folder(session, "load")
    second = runtime.work_folder(session, "load")
    assert first.startswith("hdfs:///shared/tripmart/load-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.shared_folder(make_stub_session(master, {}))


def test_cluster_warns_when_shared_folder_is_local():
    with pytest.warns(UserWarning, match="every machine mounts it"):
        runtime.shared_folder(
            make_stub_session("yarn", {runtime.SHARED_FOLDER_SETTING: "file:///work"})
        )


def test_cluster_warns_when_path_without_scheme_resolves_to_local_disk(spark):
    session = make_stub_session("yarn", {runtime.SHARED_FOLDER_SETTING: "/work"})
    session._jvm, session._jsparkSession = spark._jvm, spark._jsparkSession
    with pytest.warns(UserWarning, match="every machine mounts it"):
        runtime.shared_folder(session)


def test_materialize_bucketed_avoids_shuffle_and_leaves_no_catalog_tables(spark):
    bucketed = runtime.materialize_bucketed(
        spark.range(100).selectExpr("id % 5 AS key"), "key", 3
    )

    counts = bucketed.groupBy("key").count()

    assert sorted(counts.collect()) == [(key, 20) for key in range(5)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables(pattern="tripmart_*") == []


def test_materialize_job_cleans_up_checkpoints_and_intermediate_results(spark):
    def list_part_files() -> set[Path]:
        folder = Path(urlparse(runtime.shared_folder(spark)).path)
        return {file for file in folder.rglob("part-*") if file.is_file()}

    runtime.checkpoint(spark.range(1))
    initial_files = list_part_files()
    result = runtime.materialize_job(
        spark, lambda: runtime.checkpoint(runtime.materialize(spark.range(5)))
    )

    assert result.count() == 5 and list_part_files() - initial_files == set(
        list_input_files(result)
    )


def test_temporary_results_removes_only_results_created_in_context(spark):
    existing = runtime.materialize(spark.range(3))
    with runtime.temporary_results(spark):
        results = runtime.run_concurrently(
            spark, {"rows": lambda: runtime.materialize(existing)}
        )
        temp_files = list_input_files(results["rows"])
        assert temp_files and all(file.exists() for file in temp_files)

    assert not any(file.exists() for file in temp_files)
    assert existing.count() == 3


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    results = []
    jobs = {
        "bad": lambda: 1 / 0,
        "slow": lambda: results.append(spark.range(10).count()),
    }
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, jobs)
    assert results == [10]
