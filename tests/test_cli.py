from ridelake import cli


def test_cli_stores_the_result(spark, small_tables_dir, tmp_path):
    out = str(tmp_path / "share")
    assert cli.main(["market_share_report", "--tables", small_tables_dir, "--output", str(tmp_path / "pub"), "--result", out]) == 0
    stored = spark.read.parquet(out)
    assert set(stored.columns) == {"company", "year_month", "trips", "share"}
    assert stored.count() > 0


def test_cli_passes_months(spark, small_tables_dir, tmp_path):
    out = str(tmp_path / "months")
    cli.main(["trips_for_months", "--tables", small_tables_dir, "--months", "202001,202002", "--result", out])
    months = {r[0] for r in spark.read.parquet(out).select("year_month").distinct().collect()}
    assert months <= {"202001", "202002"}
