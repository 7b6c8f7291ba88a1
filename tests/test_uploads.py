"""CSV files of unknown layout: types found, rows kept, previews."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from turnscope.sources import uploads
from turnscope.sources.sinks import scratch_path

# Cells that decide a column's type, made up for the test.
COLUMNS = {
    "bigint": ["7", "-12", "+3", "", "0042", "9223372036854775807"],
    "double": ["1", "2.5", ".5", "-1e-3", "NaN", "Infinity", "9223372036854775808"],
    "date": ["2025-03-01", "", "2024-02-29"],
    "timestamp_ntz": ["2025-03-01", "2025-03-01T07:05:09", "2025-03-01 07:05", "2025-03-01T07:05:09.25"],
    "string": [["1", " 2"], ["2025-02-30"], ["2025-03-01T25:00:00"], ["2025-03-01T07:05:09Z"], ["1", "2025-03-01"], ["", ""], ["1", "2.5", "x"], ["1.5d"], ["1\n"]],
}


def store(spark, tmp_path, text: str):
    path = tmp_path / "upload.csv"
    path.write_text(text)
    out = scratch_path(spark, "upload-test")
    found = uploads.store_uploads(spark, {"upload": str(path)}, out).orderBy("position").collect()
    return found, out


@pytest.mark.parametrize("kind,cells", [*((k, v) for k, v in COLUMNS.items() if k != "string"), *(("string", v) for v in COLUMNS["string"])])
def test_types(spark, tmp_path, kind, cells):
    found, _ = store(spark, tmp_path, "id,a\n" + "".join(f'k{n},"{cell}"\n' for n, cell in enumerate(cells)))
    assert [tuple(row) for row in found] == [
        ("upload", 1, "id", "string", len(cells), len(cells)), ("upload", 2, "a", kind, len(cells), sum(cell != "" for cell in cells)),
    ]


def test_one_late_misfit_decides(spark, tmp_path):
    found, _ = store(spark, tmp_path, "a,b\n" + "".join(f"{k},{k}\n" for k in range(50_000)) + "50000,n/a\n")
    assert [(row.type, row.rows) for row in found] == [("bigint", 50_001), ("string", 50_001)]


def test_line_breaks_quotes_and_header_names(spark, tmp_path):
    found, out = store(spark, tmp_path, 'a name,b.c,"d,`e"\n1,"two\nlines, ""quoted""",2025-03-01\n2," ",\n3,,\n')
    assert [(row.column, row.type, row.rows, row.filled) for row in found] == [("a name", "bigint", 3, 3), ("b.c", "string", 3, 2), ("d,`e", "date", 3, 1)]
    stored = spark.read.parquet(os.path.join(out, "tables", "upload.parquet"))
    assert stored.dtypes == [("a name", "bigint"), ("b.c", "string"), ("d,`e", "date")]
    assert sorted(map(tuple, stored.collect())) == [(1, 'two\nlines, "quoted"', dt.date(2025, 3, 1)), (2, " ", None), (3, None, None)]


def test_preview_holds_the_first_rows(spark, tmp_path):
    _, out = store(spark, tmp_path, "a\n" + "".join(f"{k}\n" for k in range(9, 0, -1)))
    assert [row.a for row in spark.read.parquet(os.path.join(out, "previews", "upload.parquet")).collect()] == [9, 8, 7, 6, 5]


def test_a_file_in_parts(spark, tmp_path):
    # The last part is the largest, which Spark reads first.
    for part, keys in enumerate([range(2), range(2, 4), range(4, 3000)]):
        (tmp_path / f"part-{part}.csv").write_text("a,b\n" + "".join(f'{k},"two\nlines"\n' for k in keys))
    out = scratch_path(spark, "upload-test")
    found = uploads.store_uploads(spark, {"upload": str(tmp_path)}, out).orderBy("position").collect()
    assert [(row.column, row.type, row.rows, row.filled) for row in found] == [("a", "bigint", 3000, 3000), ("b", "string", 3000, 3000)]
    assert [row.a for row in spark.read.parquet(os.path.join(out, "previews", "upload.parquet")).collect()] == [0, 1, 2, 3, 4]


def test_files_without_rows_or_header(spark, tmp_path):
    assert [tuple(row) for row in store(spark, tmp_path, "a,b\n")[0]] == [("upload", 1, "a", "string", 0, 0), ("upload", 2, "b", "string", 0, 0)]
    assert store(spark, tmp_path, "")[0] == []
