from riskmart import cli


def test_every_listed_query_is_runnable():
    names = set(cli.runnable())
    for expected in ("family_ranking", "full_build_job", "csv_requote", "risk_flag", "change_feed_refresh"):
        assert expected in names


def test_run_writes_the_result(spark, data_root, scratch):
    out = cli.run(spark, "family_ranking", f"{data_root}/sf0.001", scratch + "/ranking")
    assert out.columns[0] == "Position" and out.count() > 0


def test_main_parses_arguments_and_writes(spark, data_root, scratch):
    cli.main(["macroarea_mart", f"{data_root}/sf0.001", scratch + "/macro"])
    assert spark.read.parquet(scratch + "/macro").columns[0] == "Macroarea"
