"""The command-line runner lists jobs and writes a job's result."""

from rivulet.__main__ import jobs, main


def test_runs_a_job(spark, data_root, scratch):
    assert main(["range_boundaries", f"{data_root}/sf0.001", f"{scratch}/out"]) == 0
    row = spark.read.parquet(f"{scratch}/out").first()
    assert row.n_bounds == 9 and list(row.bounds) == sorted(row.bounds)
    assert main(["no_such_job", f"{data_root}/sf0.001", f"{scratch}/x"]) == 2
    assert "kv_upsert" in jobs()
