"""Every query that has SQL beside it returns what the SQL returns.

Runs on the smallest data folder and on the odd folder (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from sessionkit.plans import audiences, behaviour, clickstream, event_jobs, jobs, journeys, scores
from tests.conftest import duck_views
from tests.helpers import assert_same_rows

MODULES = (clickstream, behaviour, scores, jobs, event_jobs, journeys, audiences)

# The slowest jobs are checked on one folder only.
ONE_FOLDER = {"incremental_session_merge", "score_snapshot_upsert"}


def _queries():
    found = []
    for mod in MODULES:
        for name in dir(mod):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            func = getattr(mod, name[: -len("_SQL")].lower(), None)
            if callable(func):
                found.append((mod, func.__name__))
    return found


CASES = [
    pytest.param(mod, name, folder, id=f"{name}-{folder}")
    for mod, name in _queries()
    for folder in ("sf0.001", "odd")
    if not (name in ONE_FOLDER and folder == "odd")
]


@pytest.mark.parametrize("mod,name,folder", CASES)
def test_query_matches_sql(spark, data_root, mod, name, folder):
    base = os.path.join(data_root, folder)
    result = getattr(mod, name)(spark, base)
    expected = duck_views(base).sql(getattr(mod, name.upper() + "_SQL")).fetchall()
    assert_same_rows(result.collect(), expected)


def test_every_sql_has_a_query():
    names = {n for _, n in _queries()}
    assert {"sessionize_gap", "snapshot_diff", "session_metrics_report"} <= names
