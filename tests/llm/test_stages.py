"""Tests for resuming and rerunning multi-stage pipelines."""

import pytest

from streetbook.llm.stages import run_stages
from tests.helpers import assert_same_rows


@pytest.fixture
def started():
    return []


@pytest.fixture
def filters(started):
    def make_stage(name, condition):
        def apply_filter(docs):
            started.append(name)
            return docs.filter(condition)

        return apply_filter

    return lambda **conditions: {
        name: make_stage(name, condition) for name, condition in conditions.items()
    }


def test_failed_run_resumes_after_last_completed_stage(spark, store, filters, started):
    docs = spark.range(10)
    with pytest.raises(Exception, match="made-up failure"):
        run_stages(
            store,
            docs,
            "monday",
            filters(even="id % 2 = 0", high="id < 8 OR raise_error('made-up failure')"),
        )
    assert store.edition().names() == ["even"]
    for _ in range(2):
        assert run_stages(
            store, docs, "monday", filters(even="id % 2 = 0", high="id > 4")
        ) == {"even": 5, "high": 2}
    assert started == ["even", "high", "high"]
    assert_same_rows(store.read("high"), [(6,), (8,)])


def test_stage_reruns_when_version_or_upstream_stages_change(spark, store, filters):
    stages = filters(even="id % 2 = 0", high="id > 4")
    assert run_stages(store, spark.range(0), "monday", stages) == {"even": 0, "high": 0}
    assert run_stages(store, spark.range(10), "tuesday", stages) == {
        "even": 5,
        "high": 2,
    }
    assert run_stages(store, spark.range(10), "tuesday", filters(high="id > 4")) == {
        "high": 5
    }
