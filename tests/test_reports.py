"""Written XML reports: one well-formed file per document, in the partner
layout, with ordered lines, escaped text and omitted NULL elements."""

import csv
import datetime as dt
import glob
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from vitrine.plans import sales
from vitrine.sources.tables import RetailTables

NS = "urn:test:sales"


def _local(tag):
    return tag.split("}", 1)[-1]


def _canon(e):
    return (_local(e.tag), (e.text or "").strip(), tuple(sorted(e.attrib.items())), tuple(_canon(c) for c in e))


def test_sorted_extract_files_follow_positions(spark, odd, tmp_path):
    rows = sales.sorted_sales_extract(RetailTables.load(spark, odd), str(tmp_path / "extract"), files=5).orderBy("position").collect()
    names = sorted((tmp_path / "extract").glob("part-*.csv"))
    lines = [line for name in names for line in csv.reader(name.open(encoding="utf-8", newline=""))]
    assert len(names) > 1
    assert lines == [["" if v is None else str(v) for v in row] for row in rows]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
