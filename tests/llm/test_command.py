"""Tests for the corpus query CLI."""

from benchlake.llm.__main__ import main
from benchlake.sources.snapshots import read_current
from tests.llm.support import read_table_rows


def test_cli_runs_query_and_publishes_snapshot(spark, sample_dir, tmp_path):
    main(["license_notices", f"--data={sample_dir}", f"--output={tmp_path}"])
    assert read_current(spark, str(tmp_path)).count() == len(
        read_table_rows(sample_dir)
    )
