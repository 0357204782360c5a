"""Raw manifest CSVs per split and the flat results report."""

import os
import tempfile

import pytest


def _write_csv(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_small_tables_are_marked_for_broadcast(spark):
    from coverset.sources.tables import dimension

    assert "ResolvedHint" in dimension(spark.range(5))._jdf.queryExecution().analyzed().toString()
