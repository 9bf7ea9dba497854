from larchmere.session import RECOMMENDED_CONF, checkpoint_root, scratch_path


def test_scratch_paths_are_fresh_and_below_the_shared_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "store"), scratch_path(spark, "store")
    assert a != b
    assert a.startswith(root + "/store-") and b.startswith(root + "/store-")


def test_recommended_settings_keep_adaptive_execution_and_the_ui_off():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
