"""CSV files come back as they were written, and records that don't fit are reported."""

from __future__ import annotations

import datetime as dt

from churnlab.functions import column_types
from churnlab.sources.csv_files import import_csv, write_csv

SCHEMA = "id int, note string, minutes double, at timestamp, day date, vip boolean, unused int"
MOMENT = dt.datetime(2026, 2, 3, 4, 5, 6, 123456)


def test_round_trip_of_awkward_text(spark, tmp_path):
    # made-up notes with everything that CSV files trip over
    notes = [None, "", " ", "  both ends  ", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", "two\nlines", "cr\rcrlf\r\n", "\\N", "NULL", "#no comment", "é \x85", "'"]
    rows = [(i, n, (None, 1.5, float("nan"), 1e-300)[i % 4], MOMENT, MOMENT.date(), i % 2 == 0, None) for i, n in enumerate(notes)]
    rows += [rows[4], rows[4], (None,) * 7]
    table = spark.createDataFrame(rows, SCHEMA)
    write_csv(table.repartition(3), f"{tmp_path}/files")
    found = import_csv(spark, f"{tmp_path}/files", types_if_empty=column_types(table))
    assert found.rows.dtypes == table.dtypes
    assert found.rows.exceptAll(table).count() == 0 and table.exceptAll(found.rows).count() == 0
    assert found.malformed.count() == 0


def test_malformed_records_are_reported(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,Ann\n2,"Bo, Bob"\n3\n')
    (tmp_path / "b.csv").write_text("id,name\n4,Cy,extra\n5,\n")
    found = import_csv(spark, str(tmp_path))
    assert {tuple(r) for r in found.rows.collect()} == {(1, "Ann"), (2, "Bo, Bob"), (5, None)}
    assert {r.record.strip() for r in found.malformed.collect()} == {"3", "4,Cy,extra"}


def test_files_of_both_line_ends(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,name\r\n1,"two\r\nlines"\r\n2,\r\n')
    (tmp_path / "b.csv").write_bytes(b"id,name\n3,Di")
    found = import_csv(spark, str(tmp_path))
    assert {tuple(r) for r in found.rows.collect()} == {(1, "two\nlines"), (2, None), (3, "Di")}
    assert found.malformed.count() == 0


def test_large_partitions_are_written_as_several_files(spark, tmp_path):
    write_csv(spark.range(0, 250_001, 1, 1), f"{tmp_path}/files")
    files = list((tmp_path / "files").glob("part-*"))
    assert sum(len(f.read_text().splitlines()) - 1 for f in files) == 250_001
    assert max(f.read_text().count("\n") for f in files) <= 100_001
