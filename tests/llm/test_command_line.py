from tarnhouse.llm.__main__ import main


def test_job_writes_parquet_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tarnhouse.llm.__main__.build_session", lambda: spark)
    main(["source_mix", sample_dir, str(tmp_path / "mix")])
    assert spark.read.parquet(str(tmp_path / "mix")).filter("copy > 0").count() > 0
