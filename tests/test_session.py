"""Session configuration, scratch directories and shuffle partition sizing."""

from unittest.mock import Mock

import pytest

from ledgerloom import session
from ledgerloom.errors import InvalidRequest
from ledgerloom.session import run_concurrently, create_scratch_folder, scratch_scope
from ledgerloom.sources.files import Folder
from tests.support import get_final_plan


def test_scratch_folder_is_created_under_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": tmp_path})
    assert create_scratch_folder(spark, "trial").startswith(f"file:{tmp_path}/trial-")


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_path = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_paths = run_concurrently(
            spark, lambda label: create_scratch_folder(spark, label), ["one", "two"]
        )
        assert all(Folder(spark, path).exists() for path in scoped_paths)
    assert [
        Folder(spark, path).exists() for path in (unscoped_path, *scoped_paths)
    ] == [True, False, False]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(InvalidRequest, match="spark.checkpoint.dir"):
        session.shared_folder(mock_spark)


def test_configure_session_overrides_only_required_settings(spark, settings):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.files.openCostInBytes": "7m",
        }
    )
    session.configure_session(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "7m"


def test_shuffle_partitions_scale_with_table_size_and_never_decrease(spark, settings):
    settings({session.INITIAL_PARTITIONS_SETTING: 8})
    for gigabytes in (10, 1, 0):
        session.scale_shuffle_partitions(spark, gigabytes * 2**30)
    assert ", 80), ENSURE_REQUIREMENTS" in get_final_plan(
        spark.range(10).selectExpr("id % 2").distinct()
    )


@pytest.mark.parametrize(
    ("given", "kept"),
    [("10MB", "1048576"), ("1g", "1048576"), ("256k", "256k"), ("-1", "-1")],
)
def test_broadcast_threshold_is_capped_but_never_raised(spark, settings, given, kept):
    settings({session.BROADCAST_SETTING: given})
    assert session.configure_session(spark).conf.get(session.BROADCAST_SETTING) == kept
