from tests.support import extract_readme_example


def test_readme_example_runs(spark, lake, monkeypatch, capsys):
    monkeypatch.setattr("tarnhouse.runtime.session.build_session", lambda: spark)
    exec(extract_readme_example("From Python").replace("/data/lake", lake.root), {})
    stdout = capsys.readouterr().out
    assert "Alder" in stdout and "h_index" in stdout
