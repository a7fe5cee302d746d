from contextlib import nullcontext

from fleetlens.entrypoints import cli
from fleetlens.llm import jobs
from fleetlens.plans.catalog import discover_jobs
from tests.llm.corpora import embeddings


def test_help_lists_only_corpus_jobs(capsys):
    assert cli.main(["--help"], discover_jobs(jobs), "fleetlens.llm") == cli.EXIT_OK
    stdout = capsys.readouterr().out
    assert (
        "fleetlens.llm" in stdout
        and "simhash_groups" in stdout
        and "run_outcomes" not in stdout
    )


def test_corpus_job_writes_output_under_job_name(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "open_session", lambda settings: nullcontext(spark))
    vectors = embeddings(spark, [(0, [1.0], 0), (1, [0.5], 0)])
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    argv = ["nearest_vectors", f"--input-path={tmp_path}", f"--output-path={tmp_path}"]
    assert cli.main(argv, discover_jobs(jobs)) == cli.EXIT_OK
    assert spark.read.parquet(str(tmp_path / "nearest_vectors")).collect() == [
        (0, 1, 1, 1 << 19)
    ]
