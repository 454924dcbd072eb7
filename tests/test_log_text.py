"""The log report over a folder of text files."""

from __future__ import annotations

from feedlens.plans import logs as log_jobs
from feedlens.sources.tables import ACCESS_LINES_SCHEMA
from tests.conftest import sorted_rows
from tests.test_streams import log_lines


def test_text_files_give_the_report_of_the_table(spark, tmp_path):
    lines = spark.createDataFrame(log_lines(), ACCESS_LINES_SCHEMA)
    lines.select("value").write.text(str(tmp_path / "text"))
    got = log_jobs.batch_log_report_from_text(spark, str(tmp_path / "text"), str(tmp_path / "a"))
    assert sorted_rows(got) == sorted_rows(log_jobs.run_log_report(lines, str(tmp_path / "b")))
