"""CSV line parsing, coercion, ingest and splits on made-up files and reference SQL."""

from __future__ import annotations

import glob
import os

import pytest

# Made-up exported files: a reordered header with an extra column, dirty cells,
# a repeated line, a repeated id and a trailing empty line.
FILES = {
    "a.csv": [
        "id,timestamp,value,property,plug_id,household_id,house_id",
        "1,100,10.5,1,0,0,0",
        "2,101, 3.7,1,0,0,0",
        "3,102,NaN,1,0,0.0,0",
        "4,n/a,1.0,1,0,0,0",
        "5,103,abc,1,0,0,0",
        "6,104,1.5e1,1,0,2.0,-1",
        "6,104,1.5e1,1,0,2.0,-1",
        "1,105,7.0,0,0,0,0",
        "",
    ],
    "b.csv": [
        "house_id,plug_id,property,id,timestamp,household_id,value,note",
        "1.0,3,1,7,200,3.7,20,élan",
        "2, 1,0,8,201,0,,",
    ],
}


@pytest.fixture()
def lines(spark):
    rows = [(name, i, line) for name, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_csv_files_on_disk_become_numbered_lines(spark, tmp_out):
    from wattlake.sources.csv_files import read_csv_lines

    want = []
    for folder in ("one", "two"):  # the same names in both
        os.makedirs(f"{tmp_out}/files/{folder}")
        for name, ls in FILES.items():
            with open(f"{tmp_out}/files/{folder}/{name}", "w", encoding="utf-8") as fh:
                fh.write("\n".join(ls) + "\n")
            want += [(f"{folder}/{name}", i, line) for i, line in enumerate(ls)]
    found = read_csv_lines(spark, f"{tmp_out}/files/*").collect()
    got, want = sorted(("/".join(r.file_name.split("/")[-2:]), r.line_no, r.line) for r in found), sorted(want)
    assert got == want


def test_integers_are_cut_and_never_rounded(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from wattlake.functions.numbers import truncated_long

    texts = ["3.9999999999999999999e0", "3.99999999999999999999999", "-3.7", "1.2e3", "12345e-2", ".5", "5.", "+7", "-0.9e1", "0.0001234e6", "1e-99999999999", "0e99999999999",
             "99999999999999999999e-10", " 42 ", "9223372036854775807", "0" * 60 + "7", "0." + "0" * 60 + "25e62"]
    beyond = ["1e99999999999", "9223372036854775808", "1e19", "abc", "", "1d", None]
    rows = spark.createDataFrame([(t,) for t in texts + beyond], "t string").select("t", truncated_long(F.col("t")).alias("n")).collect()
    for row in rows[: len(texts)]:
        expected = 0 if "99999999999" in (row.t.partition("e")[2]) else int(Decimal(row.t.strip()))
        assert row.n == expected, row.t
    assert [r.n for r in rows[len(texts) :]] == [None] * len(beyond)
