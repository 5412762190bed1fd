"""Per-symbol CSV files: header binding, rejects, validation, union."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quotebook.operators.bars import union_bars
from quotebook.plans import pipelines
from quotebook.sources.symbol_files import read_lines, read_symbol_csv, symbol_file_validation
from tests.compare import assert_same_rows

# Made-up price files for the test, one per layout the reader must handle.
FILES = {
    "AAA.csv": [",Date,Open,High,Low,Close,Volume", "0,2024-01-02,10.0,12.0,9.0,11.0,100",
                "1,2024-01-03,12.0,30.0,8.0,9.0,400", "1,2024-01-03,12.0,30.0,8.0,9.0,400"],
    "B.B.csv": [",Date,Open,Low,High,Close,Volume", "0,2024-01-02,5.0,4.0,6.0,5.5,200.0",
                "1,2024-01-03,,4.5,6.5,NaN,"],
    "CCC.csv": [",Date,Open,High,Low,Close,Volume,Adj Close", "0,2024-01-02,1.5,2.0,1.0,1.75,7,1.70"],
    "EMPTY.csv": [",Date,Open,High,Low,Close,Volume"],
    "BAD.csv": [",Date,Open,High,Low,Close", "0,2024-01-02,1,2,0.5,1.5"],
    "QQQ.csv": ['"","Date","Open","High","Low","Close","Volume"', '"0","2024-01-02","4.0","5.0","3.0","4.5","9"'],
}


@pytest.fixture()
def folder(scratch):
    path = os.path.join(scratch, "files")
    os.makedirs(path)
    for name, lines in FILES.items():
        with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return path


EXPECTED = [
    ("AAA", dt.date(2024, 1, 2), 10.0, 12.0, 9.0, 11.0, 100),
    ("AAA", dt.date(2024, 1, 3), 12.0, 30.0, 8.0, 9.0, 400),
    ("AAA", dt.date(2024, 1, 3), 12.0, 30.0, 8.0, 9.0, 400),
    ("B.B", dt.date(2024, 1, 2), 5.0, 6.0, 4.0, 5.5, 200),
    ("B.B", dt.date(2024, 1, 3), None, 6.5, 4.5, None, None),
    ("CCC", dt.date(2024, 1, 2), 1.5, 2.0, 1.0, 1.75, 7),
    ("QQQ", dt.date(2024, 1, 2), 4.0, 5.0, 3.0, 4.5, 9),
]


def test_read_binds_by_header_name(spark, folder):
    bars, rejected = read_symbol_csv(spark, folder)
    assert bars.columns == ["stock_name", "trade_date", "open", "high", "low", "close", "volume"]
    assert_same_rows(bars.collect(), EXPECTED, "bars")
    assert [(r["file_name"], r["reason"]) for r in rejected.collect()] == [
        ("BAD.csv", "header lacks a required column")
    ]


def test_validation(spark, folder):
    rows = symbol_file_validation(read_lines(spark, folder)).collect()
    assert_same_rows(
        rows,
        [
            ("AAA.csv", True, False, 3, 0),
            ("B.B.csv", True, True, 2, 1),
            ("CCC.csv", True, False, 1, 0),
            ("EMPTY.csv", True, False, 0, 0),
            ("BAD.csv", False, False, 1, 0),
            ("QQQ.csv", True, False, 1, 0),
        ],
        "validation",
    )


def test_load_symbol_files_registers_view(spark, folder):
    view, _rejected = pipelines.load_symbol_files(spark, folder, "data")
    again, _ = pipelines.load_symbol_files(spark, folder, "data")
    moved = {(r["stock_name"], r["trade_date"]): r["stock_moved"] for r in spark.sql("SELECT * FROM data").collect()}
    assert moved[("AAA", dt.date(2024, 1, 2))] == (11.0 - 10.0) / 10.0 * 100
    assert moved[("B.B", dt.date(2024, 1, 3))] is None
    assert again.count() == view.count() == len(EXPECTED)


def test_union_keeps_every_row(spark, folder):
    files, _ = read_symbol_csv(spark, folder)
    stacked = union_bars([files, files])
    assert_same_rows(stacked.collect(), EXPECTED + EXPECTED, "union")


def test_lines_table_matches_brute_force(spark, tables_dir):
    """The built files of the tables give the rows a plain-Python reader gives."""
    import duckdb

    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{tables_dir}/symbol_file_lines.parquet' ORDER BY 1, 2"
    ).fetchall()
    files: dict[str, list[str]] = {}
    for name, _no, line in lines:
        files.setdefault(name, []).append(line)
    expected = []
    for name, body in files.items():
        header = [h.strip() for h in body[0].split(",")]
        need = ["Date", "Open", "High", "Low", "Close", "Volume"]
        if not all(n in header for n in need):
            continue
        pos = [header.index(n) for n in need]
        for line in body[1:]:
            f = line.split(",")
            cell = [f[p].strip() if p < len(f) else "" for p in pos]

            def num(x):
                try:
                    v = float(x)
                except ValueError:
                    return None
                return None if v != v else v

            vol = num(cell[5])
            expected.append((
                name[:-4] if name.endswith(".csv") else name,
                dt.date.fromisoformat(cell[0]) if cell[0] else None,
                num(cell[1]), num(cell[2]), num(cell[3]), num(cell[4]),
                None if vol is None else int(vol),
            ))
    rows = spark.createDataFrame(lines, "file_name string, line_no int, line string").selectExpr("file_name", "line", "line_no = 0 AS is_header")
    from quotebook.sources.symbol_files import bars_from_lines

    assert_same_rows(bars_from_lines(rows).collect(), expected, "lines")


def test_header_by_position_and_quoted_fields(spark, scratch):
    # Made-up price files for the test.
    files = {
        "NUM.csv": ["52,Date,Open,High,Low,Close,Volume", "0,2024-01-02,1,2,0.5,1.5,10"],
        "TEXT.csv": [",Date,Open,High,Low,Close,Volume", "bad,,,,,,", ",Date,Open,High,Low,Close,Volume"],
        "QUOTE.csv": [",Name,Date,Open,High,Low,Close,Volume", '0,"Smith, ""J"" Inc",2024-01-02,1,2,0.5,1.5,10'],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    bars, rejected = read_symbol_csv(spark, scratch)
    whole = (dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10)
    none = ("TEXT", *[None] * 6)
    assert_same_rows(bars.collect(), [("NUM", *whole), ("QUOTE", *whole), none, none], "bars")
    assert rejected.count() == 0


def test_blank_lines_are_data_lines(spark, scratch):
    """Blank first, middle and last lines; the files are made up for the test."""
    header, line = ",Date,Open,High,Low,Close,Volume", "0,2024-01-02,1,2,0.5,1.5,10"
    files = {"MID.csv": [header, line, "", "  ", line], "END.csv": [header, line, ""], "TOP.csv": ["", header, line]}
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    bars, rejected = read_symbol_csv(spark, scratch)
    whole = (dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10)
    none = [None] * 6
    expected = [("MID", *whole)] * 2 + [("MID", *none)] * 2 + [("END", *whole), ("END", *none)]
    assert_same_rows(bars.collect(), expected, "bars")
    assert [tuple(r) for r in rejected.select("file_name", "header").collect()] == [("TOP.csv", [""])]
    counted = {r.file_name: (r.header_ok, r.n_lines, r.n_incomplete) for r in symbol_file_validation(read_lines(spark, scratch)).collect()}
    assert counted == {"MID.csv": (True, 4, 2), "END.csv": (True, 2, 1), "TOP.csv": (False, 2, 0)}


def test_files_split_into_many_blocks(spark, scratch):
    """Only the first line of a file is its header, wherever Spark cuts the file."""
    for name in ("A.csv", "B.csv"):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(",Date,Open,High,Low,Close,Volume\n" + "0,2024-01-02,1,2,0.5,1.5,10\n\n" * 3000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9001")
    try:
        counted = read_lines(spark, scratch).groupBy("file_name", "is_header").count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, counted)) == [(f, h, n) for f in ("A.csv", "B.csv") for h, n in ((False, 6000), (True, 1))]
