"""Landed tables are published together or not at all."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from casetrail.sources.landing import land
from casetrail.sources.snapshots import SnapshotStore
from casetrail.sources.tables import Tables


def test_tables_are_published_together(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="casetrail-test-")
    broken = t.reasons.withColumn("description", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        land(spark, root, t.steps, t.cases, t.statuses, broken, run_key="first")
    assert SnapshotStore(spark, root).latest() is None
    landed = land(spark, root, t.steps, t.cases, t.statuses, t.reasons, run_key="second")
    published = SnapshotStore(spark, root).snapshots()
    assert [s.run_key for s in published] == ["second"]
    assert published[0].stats == {name: df.count() for name, df in landed.items()}
    assert landed["steps"].count() == t.steps.count()
