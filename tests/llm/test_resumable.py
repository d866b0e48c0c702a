"""Test which steps are rerun and which are skipped when a job resumes."""

from pathlib import Path

import pytest

from snapmart.llm.resumable import ResumableJob
from snapmart.sources.scratch import write_table

STEPS = ["first", "second", "third"]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "input").mkdir()
    (tmp_path / "input/part-0").write_text("some rows")
    return tmp_path


def run_steps(spark, base_dir, stop_in=None):
    def write_step(path):
        executed_steps.append(Path(path).parent.name)
        df = write_table(spark.range(3, numPartitions=1), path)
        if executed_steps[-1] == stop_in:
            raise OSError("stopped halfway")
        return df

    job = ResumableJob(spark, str(base_dir / "output"), [str(base_dir / "input")])
    executed_steps = []
    assert [job.step(name, write_step).rows for name in STEPS] == [3, 3, 3]
    return executed_steps


def test_job_resumes_from_failed_step(spark, folder):
    with pytest.raises(OSError, match="stopped halfway"):
        run_steps(spark, folder, stop_in="second")
    assert run_steps(spark, folder) == ["second", "third"]
    assert run_steps(spark, folder) == []


def test_new_input_file_invalidates_all_steps(spark, folder):
    run_steps(spark, folder)
    (folder / "input/part-1").write_text("more rows")
    assert run_steps(spark, folder) == STEPS


def test_truncated_checkpoint_invalidates_step_and_downstream_steps(spark, folder):
    run_steps(spark, folder)
    (folder / "output/second/receipt.json").write_text('{"step": "sec')
    assert run_steps(spark, folder) == ["second", "third"]
