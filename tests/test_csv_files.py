"""A folder of CSV files with differing columns."""

from __future__ import annotations

import math

import pytest

from segmint.sources.csv_files import read_csv

TYPES = {"id": "bigint", "name": "string", "n": "double", "flag": "int"}


def test_columns_are_bound_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,n\n1,one,1.5\n2,,NaN\n")
    (tmp_path / "b.csv").write_text("﻿n,extra,id,flag\n-Infinity,x,3,1\nmany,x,4\n")
    (tmp_path / "c.csv").write_text("name,id\n")
    (tmp_path / "d.csv").write_text("")
    rows = {r.id: (r.name, r.n, r.flag) for r in read_csv(spark, str(tmp_path), TYPES).collect()}
    assert math.isnan(rows[2][1])
    assert rows == {1: ("one", 1.5, None), 2: (None, rows[2][1], None), 3: (None, -math.inf, 1), 4: (None, None, None)}


def test_text_returns_unchanged(spark, tmp_path):
    texts = ["", None, " spaces ", 'say "hi", twice', "two\nlines", "old\rmac", "dos\r\n", "back\\slash\\", '\\"', "é 語 🙂", "#no comment", "'", "\t", '"', "NULL", '""']
    rows = list(enumerate(texts))
    for part in range(2):
        frame = spark.createDataFrame(rows[part::2], "id long, name string").coalesce(1)
        columns = ["id", "name"] if part else ["name", "id"]
        frame.select(columns).write.options(header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / str(part)))
    assert sorted((r.id, r.name) for r in read_csv(spark, f"{tmp_path}/*", TYPES).collect()) == rows


def test_many_rows_of_many_files_stay_with_their_header(spark, tmp_path):
    """Files end inside and at the end of the batches that Spark passes on."""
    for i, size in enumerate([9_999, 10_000, 1, 10_001, 3]):
        names = ["id", "flag"] if i % 2 else ["flag", "id"]
        lines = [",".join(str({"id": i * 100_000 + j, "flag": i}[name]) for name in names) for j in range(size)]
        (tmp_path / f"{i}.csv").write_text("\n".join([",".join(names), *lines]))
    table = read_csv(spark, str(tmp_path), TYPES).coalesce(1)
    assert table.filter("id div 100000 = flag").count() == table.count() == 30_004


def test_too_wide_files_are_an_error(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("id,a,b\n1,2,3\n")
    assert read_csv(spark, str(tmp_path), TYPES, max_columns=3).count() == 1
    with pytest.raises(Exception, match="more than 2 columns"):
        read_csv(spark, str(tmp_path), TYPES, max_columns=2).collect()
