"""The raw file scan agrees with a plain Python reading of the same files."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from saleslake import jobs
from tests.conftest import data


def _python_records(content: str):
    def one(text):
        try:
            return True, json.loads(text)
        except ValueError:
            return False, None

    if not content.strip():
        return "empty", []
    ok, v = one(content)
    if ok and isinstance(v, list):
        return "array", v
    lines = [line for line in content.split("\n") if line.strip()]
    parsed = [one(line) for line in lines]
    if lines and all(ok for ok, _ in parsed):
        return "lines", [v for _, v in parsed]
    return "unreadable", None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scan_and_counts_match_python(spark, dataset):
    folder = data(dataset)
    table = pq.read_table(f"{folder}/raw_files.parquet", columns=["file_path", "content"]).to_pylist()
    expected_layout, expected = {}, {}
    for row in table:
        layout, recs = _python_records(row["content"])
        expected_layout[row["file_path"]] = (layout, None if recs is None else len(recs))
        for i, r in enumerate(recs or []):
            expected[(row["file_path"], i)] = r
    got_layout = {r.file_path: (r.layout, r.records) for r in jobs.file_row_counts(spark, folder).collect()}
    assert got_layout == expected_layout
    got = {(r.file_path, r.pos): json.loads(r.record) for r in jobs.json_array_scan(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in expected)
    assert Counter(k[0] for k in got) == Counter(k[0] for k in expected)


# Made-up records; the first text value imitates a border between records.
RECORD = '{"client": "a\\\\\\"},{[", "tags": [1, {"x": [[]]}], "price": 1}'
