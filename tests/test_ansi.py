"""Results must not depend on the session's ANSI mode: every conversion is written to give
NULL on bad input rather than relying on the session to fail or to be lenient."""

import os

import pytest

from itemflow.plans import changes, items, policies, trips
from tests.conftest import rows_of

JOBS = [
    ("policy_export", lambda s, t, o: policies.policy_export(s, t, output_path=o)),
    ("trip_load", lambda s, t, o: trips.trip_load(s, t)),
    ("trip_conversion_failures", lambda s, t, o: trips.trip_conversion_failures(s, t)),
    ("item_match_catalog", lambda s, t, o: items.item_match_catalog(s, t)),
    ("change_feed_validate", lambda s, t, o: changes.change_feed_validate(s, t, quarantine_dir=o)),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_same_result_with_ansi_on_and_off(spark, each_tables, scratch, name, job):
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(rows_of(job(spark, each_tables, os.path.join(scratch, ansi))))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
