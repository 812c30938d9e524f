"""Physical plan shape of every job: Python runs only where HTML, or
multi-keyword matching needs it,
windows are always partitioned, and scans read only the columns a job uses."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from aromalytics.jobs import JOBS
from conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")
PYTHON_ALLOWED = {"page_rating_extract", "page_layout_breakage",
                  "keyword_category_coverage", "accord_social_sentiment"}


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="extended")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    physical = text[text.index("== Physical Plan =="):]
    if name not in PYTHON_ALLOWED:
        assert not any(node in physical for node in PYTHON_NODES), physical
    for line in physical.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, line


def test_scans_are_pruned(spark):
    text = plan_text(JOBS["category_market_summary"](spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert any("perfume_name" in s and "url" not in s and "gender" not in s for s in schemas)


def test_status_filter_is_pushed_down(spark):
    text = plan_text(JOBS["latest_successful_pages"](spark, data_dir("sf0.001")))
    assert "EqualTo(status_code,200)" in text and "html" not in re.findall(r"ReadSchema: (struct<[^>]*>)", text)[0]
