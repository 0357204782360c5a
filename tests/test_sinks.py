"""Sinks: history exports, prepared manifests, exported scores and the quarantine table."""

import os
import tempfile

from pyspark.sql import functions as F
from coverset.sources.predictions import flag_exports, quarantined
from coverset.sources.tables import model_info, read_table


def test_quarantine_has_a_reason_per_rejected_row(spark, sf001):
    flagged = flag_exports(read_table(spark, sf001, "softmax_exports"), model_info(spark, sf001))
    q = quarantined(flagged)
    assert q.count() == q.select("row_id").distinct().count() > 0
    assert q.where(F.col("reason").isNull()).count() == 0
