"""The command line lists jobs and writes a job's result."""

from zonepulse.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "batch_demand" in names and "messages_to_store" in names and len(names) >= 60


def test_run_writes_the_job_result(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    assert main(["run", "count_demand", base, "--out", f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["location", "demand_count"]
    total = spark.read.parquet(f"{base}/timed_requests.parquet").count()
    assert written.groupBy().sum("demand_count").first()[0] == total


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
