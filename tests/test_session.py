"""Session settings and the shared work folder."""

from daybook import session


def test_run_folders_are_unique_and_under_the_shared_root(spark):
    root = session.shared_root(spark)
    a, b = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert a != b and a.startswith(root + "/daybook/job-") and b.startswith(root + "/daybook/job-")


def test_recommended_settings_cover_time_zone_and_adaptive_execution():
    conf = session.RECOMMENDED_CONF
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_checkpoints_are_deleted_after_use():
    assert session.RECOMMENDED_CONF["spark.cleaner.referenceTracking.cleanCheckpoints"] == "true"


def test_checkpoints_go_to_a_shared_folder(spark):
    session.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert spark.range(5).checkpoint().count() == 5
