import os

from pyspark.sql import functions as F

from creditloop import session
from creditloop.plans import drift


def _stage_dirs(spark):
    base = session.shared_dir(spark).removeprefix("file:")
    return {d for d in os.listdir(base) if d.startswith("stage-")}


def test_staged_block_removes_only_its_own_folders(spark, small):
    kept = session.materialize(spark.range(5))
    kept_dir = os.path.basename(os.path.dirname(kept.inputFiles()[0].replace("file:", "")))
    outside = _stage_dirs(spark)
    assert kept_dir in outside
    with session.staged(spark):
        rows = drift.drift_report(spark, small).collect()
        assert _stage_dirs(spark) > outside
    assert len(rows) > 0
    assert _stage_dirs(spark) == outside
    # A folder staged before the block is still there and readable.
    assert kept.agg(F.sum("id")).first()[0] == 10
    assert session.drop_staged(spark) >= 1
    assert kept_dir not in _stage_dirs(spark)


def test_work_folders_keep_the_scheme_of_the_shared_folder(spark):
    base = session.shared_dir(spark)
    assert base.startswith("file:")
    assert session.new_work_dir(spark, "job").startswith(f"{base}/job-")
    assert session.materialize(spark.range(3)).count() == 3
