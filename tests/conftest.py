import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from coverset.session import local_session

TABLES = [
    "class_catalog", "model_runs", "model_heads", "softmax_exports", "image_features", "epoch_log",
    "logit_snapshots", "lesion_manifest", "grade_manifest", "image_files", "run_metrics", "run_class_coverage",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="coverset-tests-")
    s = local_session(cpus=4, shuffle_partitions=8, scratch=os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    return v


def _close(a, b, tol):
    if isinstance(a, list) or isinstance(b, list):
        if a is None or b is None:
            return a is None and b is None
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(df, sql: str, data_dir: str, key: list[str], tol: float = 1e-9):
    """Compare a Spark DataFrame with the rows of reference SQL, matched by key."""
    got = df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    w = {tuple(_norm(r[k]) for k in key): r for _, r in want.iterrows()}
    assert g.keys() == w.keys(), "keys differ"
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c in want.columns:
            if not _close(_norm(gr[c]), _norm(wr[c]), tol):
                bad.append((k, c, _norm(gr[c]), _norm(wr[c])))
    assert not bad, bad[:5]


def assert_frames_equal(got_df, want_df, key: list[str], tol: float = 1e-12):
    """Compare two Spark DataFrames row by row, matched by key."""
    got, want = got_df.toPandas(), want_df.select(*got_df.columns).toPandas()
    assert len(got) == len(want), (len(got), len(want))
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    w = {tuple(_norm(r[k]) for k in key): r for _, r in want.iterrows()}
    assert g.keys() == w.keys(), "keys differ"
    bad = [(k, c) for k, wr in w.items() for c in want.columns if not _close(_norm(g[k][c]), _norm(wr[c]), tol)]
    assert not bad, bad[:5]
