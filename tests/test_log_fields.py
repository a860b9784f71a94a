"""Log fields named by a parameter: file labels, whole numbers and whole-text patterns."""

from __future__ import annotations

from thermoscope.operators import logs
from thermoscope.plans import log_jobs


def test_fields_are_found_by_label_and_as_written(spark, sf0001):
    records = log_jobs.records(spark, sf0001)
    jobs = {r["value"] for r in logs.label_values(records, "job").collect()}
    assert jobs == {"api", "etl", "stream"}
    assert logs.field_filter(records, [("job", "=", "etl")]).count() == records.where("job = 'etl'").count() > 0
    made_up = records.limit(1).selectExpr("* except (duration_ms, user)", "12.0D as duration_ms", "'ana\n' as user")
    assert logs.field_filter(made_up, [("duration_ms", "=", "12")]).count() == 1
    assert logs.field_filter(made_up, [("user", "=~", "ana")]).count() == 0
