import pytest

from repayflow.plans import upload_jobs
from repayflow.plans.sql import load
from tests.compare import assert_matches

LINE = ["source_file", "line_number"]
JOBS = {
    "ingest_due_uploads": (upload_jobs.ingest_due_uploads, LINE),
    "ingest_contact_uploads": (upload_jobs.ingest_contact_uploads, LINE),
    "parse_mixed_timestamps": (upload_jobs.parse_mixed_timestamps, LINE),
    "unparseable_dates": (upload_jobs.unparseable_dates, ["table_name", *LINE, "column_name"]),
    "merge_due_uploads": (upload_jobs.merge_due_uploads, ["due_id"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    job, key = JOBS[name]
    assert assert_matches(job(spark, sf001), load(name), sf001, key) > 0
