"""Work on files is dealt out over all tasks, however few bytes their names take."""

import pytest
from landgate.session import task_count
from landgate.sources.storage import read_texts


@pytest.mark.parametrize("work", [read_texts])
def test_files_of_one_partition_are_shared_by_all_tasks(spark, work):
    files = spark.range(100).selectExpr("id as file_id", "'/nowhere' as path", "'/nowhere' as location", "'/else' as destination")
    assert work(files.coalesce(1)).rdd.getNumPartitions() == task_count(spark)
