import runpy

from tests.tables import tuples


def test_cli_runs_query(spark, table, tmp_path, monkeypatch, output_dir):
    table([(1, "a b c")]).write.parquet(str(tmp_path / "documents.parquet"))
    args = ["token_counts", str(tmp_path), "--result-dir", output_dir]
    monkeypatch.setattr("sys.argv", ["stockwright.llm", *args])
    runpy.run_module("stockwright.llm", run_name="__main__")
    assert tuples(spark.read.parquet(output_dir)) == [(1, 5, 3, False)]
