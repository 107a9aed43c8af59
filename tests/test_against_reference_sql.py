"""Reports and checks return what their reference SQL returns over the same
relations, in the same order where it gives one, on the regular tables and on
the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from orderlens import jobs
from orderlens.plans.batches import stored
from orderlens.plans.oracle import reference_sql
from orderlens.plans.relations import RELATION_NAMES, Relations
from orderlens.sources.raw import load_raw
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def shared(spark, request, tmp_path_factory):
    """The relations of one folder, stored once for all statements."""
    base = request.getfixturevalue(request.param)
    folder = tmp_path_factory.mktemp("relations")
    rel, frames = Relations(load_raw(spark, base)), {}
    for name in (*RELATION_NAMES, "current_items"):
        frames[name] = stored(rel.replace(**frames).relation(name).coalesce(1), str(folder / name))
    files = {name: f"{folder}/{name}/*.parquet" for name in frames}
    files |= {name: f"{base}/{name}.parquet" for name in ("purchase_logs", "item_logs", "promos")}
    assert all(Path(f.replace("/*.parquet", "")).exists() for f in files.values())
    return base, rel.replace(**frames), files


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, shared, monkeypatch, name):
    base, rel, files = shared
    monkeypatch.setattr(jobs, "relations", lambda *_: rel)
    ordered = bool(re.search(r"ORDER BY [^()]*$", SQL[name].strip()))
    assert_same_rows(getattr(jobs, name)(spark, base), files, SQL[name], ordered)
