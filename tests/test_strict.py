"""Strict loading: an unreadable uplift rate stops the job instead of becoming NULL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from faena.plans import lookups
from faena.sources import schema_of


def _write(spark, folder, rows):
    spark.createDataFrame(rows, schema_of("pay_uplift")).write.mode("overwrite").parquet(
        os.path.join(folder, "pay_uplift.parquet"))
    return folder


def test_clean_rates_load(spark, tmp_path):
    folder = _write(spark, str(tmp_path), [("G1", " 2025-01", "0.25"), (None, "2025-02", " 0.5 ")])
    got = {(r.uplift_group, r.month): r.uplift_rate
           for r in lookups.uplift_rate_strict(spark, folder).collect()}
    assert got == {("G1", dt.date(2025, 1, 1)): 0.25, (None, dt.date(2025, 2, 1)): 0.5}


@pytest.mark.parametrize("junk", ["x", "", "n/d", "#REF!", "0,09375", "nan"])
def test_junk_rate_stops_the_job(spark, tmp_path, junk):
    folder = _write(spark, str(tmp_path), [("G1", "2025-01", "0.25"), ("G2", "2025-01", junk)])
    with pytest.raises(Exception, match="unreadable uplift rate"):
        lookups.uplift_rate_strict(spark, folder).collect()
    # The check runs even if the rate itself is not read.
    with pytest.raises(Exception, match="unreadable uplift rate"):
        lookups.uplift_rate_strict(spark, folder).count()
    with pytest.raises(Exception, match="unreadable uplift rate"):
        lookups.uplift_rate_strict(spark, folder).select("uplift_group").collect()


def test_generated_tables_with_junk_are_refused(spark, data_dir):
    with pytest.raises(Exception, match="unreadable uplift rate"):
        lookups.uplift_rate_strict(spark, os.path.join(data_dir, "sf0.001")).collect()
