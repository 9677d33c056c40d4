"""Tests that retrying partially completed tasks, as happens after executor loss, does not change results."""

import pytest
from pyspark import TaskContext

from benchlake.operators.ordered import number_rows_without_shuffle
from benchlake.session import stage_and_count
from benchlake.sources.journals import Journal
from benchlake.suite.runner import execute_and_discard

ROWS = 40_000


@pytest.fixture
def flaky(spark):
    """Return a four-partition DataFrame whose tasks each fail on the first attempt, after emitting all their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return spark.range(ROWS, numPartitions=4).mapInArrow(fail_once, "id bigint")


def test_retried_rows_are_counted_once(flaky):
    staged_df, even_count = stage_and_count(flaky, "id % 2 = 0")
    assert (staged_df.count(), even_count, execute_and_discard(flaky)["rows"]) == (
        ROWS,
        ROWS // 2,
        ROWS,
    )


def test_row_numbers_stay_unique_and_contiguous(flaky):
    numbered_df, max_row_number = number_rows_without_shuffle(flaky, ["id"], "number")
    assert max_row_number == ROWS and numbered_df.where("number != id + 1").isEmpty()


def test_append_discards_output_of_failed_attempts(spark, flaky, tmp_path):
    journal = Journal(str(tmp_path / "journal"), "id bigint, day date", "day")
    journal.append(flaky.selectExpr("id", "date '2024-07-01' AS day"))
    assert journal.read(spark).count() == ROWS
