"""The lake command ends in failure when a file never arrived, after writing its reports."""

import os
import posixpath
import re

from cabflow import __main__ as command
from cabflow.sources.layout import work_root


def test_missing_file_fails_the_command_after_the_reports(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    log = spark.read.parquet(f"{data_dir}/source_files.parquet").where("period_year = 2025")
    never = {r[0] for r in log.groupBy("file_name").agg({"http_status": "min"}).where("`min(http_status)` <> 200").collect()}
    assert never
    seen = []
    for _ in range(2):
        assert command.main(["run_lake", "--data-dir", data_dir]) == 1
        assert set(re.findall(r"trips_[\w.-]+\.parquet", capsys.readouterr().err)) == never
        reports = posixpath.join(work_root(spark), "cabflow", "lake", "reports")
        assert {r.file_name for r in spark.read.parquet(f"{reports}/landing").where("status = 'failed'").collect()} == never
        seen.append(sorted(map(tuple, spark.read.parquet(f"{reports}/monthly_revenue").collect())))
    assert seen[0] == seen[1] != []
    assert spark.read.parquet(f"{reports}/landing").where("status = 'landed'").count() == 0
