"""The command-line runner exposes every job and runs one."""

from vitrine.__main__ import available_jobs, main


def test_every_job_is_exposed():
    names = set(available_jobs())
    assert {"rfv_segments", "layer_refresh", "check_constraints", "generate_orders"} <= names
    assert len(names) >= 60


def test_runs_a_job_to_a_folder(spark, small_root, tmp_path):
    out = tmp_path / "headline"
    main(["delivery_headline", small_root, "--output", str(out)])
    assert spark.read.parquet(str(out)).count() <= 1


def test_job_over_a_published_lake_with_options(spark, small_root, tmp_path, capsys):
    from vitrine.__main__ import main
    from vitrine.plans.refresh import layer_refresh
    layer_refresh(spark, small_root, str(tmp_path)).collect()
    shown = []
    for root in (small_root, str(tmp_path)):
        main(["daily_sales", root, "start=2026-01-05", "end=2026-01-06"])
        shown.append(capsys.readouterr().out)
    assert shown[0] == shown[1] and "2026-01-06" in shown[0] and "2026-01-07" not in shown[0]


def test_options_are_names_with_values():
    import argparse

    import pytest
    from vitrine.__main__ import option
    assert [option(x) for x in ("limit=5", "start=2026-01-05", "segment=a=b")] == [
        ("limit", 5), ("start", "2026-01-05"), ("segment", "a=b")]
    with pytest.raises(argparse.ArgumentTypeError):
        option("2026-01-05")
