"""Dump loaders keep lines unchanged and refuse malformed review files without replacing the table."""

from __future__ import annotations

import gzip
import tempfile

import pytest

from reviewstar.sources import files
from reviewstar.tables import TableStore


def test_raw_lines_survive_unchanged(spark):
    # Made-up metadata lines with commas, quotes, tabs, U+00FE, a carriage return and an empty line.
    lines = ['{"asin": "A", "title": "a, \\"b\\""}', "þ separated þ text", "tab\there", "cr\rinside", "", "{'asin': 'B'}"]
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(f"{folder}/part-1.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines[:3]) + "\n")
    with gzip.open(f"{folder}/part-2.txt.gz", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines[3:]) + "\n")
    got = sorted(r.json_string for r in files.load_raw_lines(spark, folder).collect())
    assert got == sorted(lines)


def test_malformed_review_line_fails_and_keeps_the_table(spark):
    # Made-up review files: one good, one with a line that is not JSON.
    folder = tempfile.mkdtemp(prefix="ndjson-")
    with open(f"{folder}/good.json", "w") as fh:
        fh.write('{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "helpful": [1, 2]}\n')
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = store.write_checked(files.load_ndjson(spark, folder), "raw_reviews")
    assert [(r.reviewerID, r.helpful) for r in first.collect()] == [("R1", [1, 2])]
    with open(f"{folder}/bad.json", "w") as fh:
        fh.write('{"reviewerID": "R2", "asin": "P2"}\nthis is not json\n')
    with pytest.raises(Exception):
        store.write_checked(files.load_ndjson(spark, folder), "raw_reviews")
    assert [r.reviewerID for r in store.read("raw_reviews").collect()] == ["R1"]


@pytest.mark.parametrize("line", ['[{"asin": "P1"}, {"asin": "P2"}]', "[]", '{"asin": "P1"} junk', "7"])
def test_a_line_must_be_one_object(spark, line):
    # Made-up review file whose only line is valid JSON in part, but not one record.
    folder = tempfile.mkdtemp(prefix="ndjson-")
    with open(f"{folder}/lines.json", "w") as fh:
        fh.write(line + "\n")
    with pytest.raises(Exception):
        files.load_ndjson(spark, folder).collect()
