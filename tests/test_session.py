from sillage.session import SESSION_SETTINGS, prepare, run_dir, shared_dir


def test_prepare_applies_settings(spark):
    prepare(spark)
    for key, value in SESSION_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(base + "/sillage/job/") and second.startswith(base + "/sillage/job/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert base == configured.rstrip("/")
