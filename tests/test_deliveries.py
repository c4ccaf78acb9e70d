"""Tests for reading and archiving files on disk. The data is synthetic, and some files are deliberately malformed."""

import gzip
from datetime import date

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    HEADER,
    make_df,
    line,
    collect_rows,
    collect_values,
)
from tillhouse.session import settings
from tillhouse.sources import snapshots
from tillhouse.sources.archive import get_archive_stats, archive_files
from tillhouse.sources.deliveries import read_deliveries, scan_lines, scan_pending_lines

RUN_DATE = date(2026, 1, 5)


def test_preserves_line_numbers_across_file_splits(spark, inbox, deliver):
    for name in ("b.csv", "aa.csv"):
        deliver(
            name,
            [line(saleid=line_no) if line_no % 7 else "" for line_no in range(2, 1500)],
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = collect_rows(
            read_deliveries(spark, str(inbox)),
            "load_pos",
            "source_file",
            "line_no",
            "saleid",
        )
    expected = [
        (name, line_no, str(line_no))
        for name in ("aa.csv", "b.csv")
        for line_no in range(2, 1500)
        if line_no % 7
    ]
    assert [row[1:] for row in rows] == expected
    assert len({row[0] for row in rows}) == len(rows)


def test_preserves_raw_values_and_malformed_lines(spark, deliver):
    malformed = [
        line(productname='"open'),
        line(productname='"a"b'),
        line() + ",extra",
        "1,2",
    ]
    path = deliver(
        "a.csv",
        [
            line(saleid="007", productname='"Pot, 12"""', brand='"NA"', category=" "),
            *malformed,
        ],
    )
    rows = collect_rows(
        read_deliveries(spark, path),
        "line_no",
        "saleid",
        "productname",
        "brand",
        "category",
        "bad_line",
    )
    assert rows[0] == (2, "007", 'Pot, 12"', None, " ", None)
    assert rows[1:] == [
        (line_no, None, None, None, None, text)
        for line_no, text in enumerate(malformed, 3)
    ]


def test_by_header_maps_columns_per_file(spark, inbox, deliver):
    deliver("usual.csv", [line()])
    (inbox / "moved.csv").write_text(
        '\N{BYTE ORDER MARK}"Price",Currency,SaleID\n5,USD,2\n\n6,3\n', encoding="utf-8"
    )
    (inbox / "broken.csv").write_text('"SaleID\n"4\n')
    rows = collect_rows(
        read_deliveries(spark, str(inbox), by_header=True),
        "saleid",
        "price",
        "brand",
        "bad_line",
    )
    assert rows[:2] == [("1", "100", "Acme", None), ("2", "5", None, None)]
    assert rows[2:] == [(None, None, None, '"4'), (None, None, None, "6,3")]


def test_reads_windows_and_gzip_files(spark, inbox):
    (inbox / "windows.csv").write_bytes(
        f"{HEADER}\r\n{line()}\r\n{line()}".encode("utf-8-sig")
    )
    (inbox / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{line()}\n".encode())
    )
    assert (
        collect_values(read_deliveries(spark, str(inbox)), "saledate")
        == ["2024-01-06"] * 3
    )


def test_source_file_is_relative_to_input_directory(spark, inbox, deliver):
    (inbox / "north").mkdir()
    for name in (
        "sales 1+2%.csv",
        "north/sales 1+2%.csv",
        "notes.txt",
        "_uploading.csv",
    ):
        deliver(name, [line()])

    def get_source_files(path):
        return collect_values(read_deliveries(spark, f"{inbox}/{path}"), "source_file")

    assert get_source_files("") == [
        "north/sales 1+2%.csv",
        "notes.txt",
        "sales 1+2%.csv",
    ]
    assert (
        get_source_files("s*.csv")
        == get_source_files("north/sales 1+2%.csv")
        == ["sales 1+2%.csv"]
    )


def test_large_delivery_written_in_parallel_is_read_and_archived_as_one_file(
    spark, inbox, tmp_path
):
    lines = [HEADER, *(f"{line_no},é" for line_no in range(2, 210_001))]
    lines_df = make_df(
        spark,
        snapshots.TABLES["inbox_lines"],
        [("a.csv", *numbered_line) for numbered_line in enumerate(lines, 1)],
    )
    archive_dir = str(tmp_path / "archive")
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.files.maxPartitionBytes": "200k"}
    ):
        snapshots.write_inbox_files(lines_df, str(inbox))
        assert (
            collect_rows(read_deliveries(spark, str(inbox)), "line_no", "bad_line")
            == list(enumerate(lines, 1))[1:]
        )
        assert (
            archive_files(
                scan_lines(spark.read, str(inbox)), str(inbox), archive_dir, RUN_DATE
            )
            == 1
        )

    (archived_file,), content = (
        tmp_path / "archive" / "20260105"
    ).iterdir(), "\n".join([*lines, ""]).encode()
    assert archived_file.read_bytes() == content
    assert collect_rows(get_archive_stats(spark, archive_dir, RUN_DATE)) == [
        ("a.csv", str(archived_file), len(lines), len(content))
    ]


def test_replay_preserves_special_file_names(spark, inbox):
    names = sorted(
        [
            "a:b.csv",
            "_a.csv",
            ".a",
            "a.gz",
            "source_file=a.txt",
            "ü 1+2%41[*].csv",
            "a\\b",
            "a._COPYING_",
        ]
    )
    rows = [
        (name, *numbered_line)
        for name in names
        for numbered_line in enumerate([HEADER, line()], 1)
    ]
    snapshots.write_inbox_files(
        make_df(spark, snapshots.TABLES["inbox_lines"], rows), str(inbox)
    )
    assert collect_values(read_deliveries(spark, str(inbox)), "source_file") == names


def test_logs_skipped_hidden_files(spark, inbox, deliver, caplog):
    (inbox / "north").mkdir()
    for name in ("a.csv", "_b.csv", "north/.c.csv"):
        deliver(name, [line()])
    assert read_deliveries(spark, str(inbox)).count() == 1
    assert (
        "2 paths are passed over" in caplog.text
        and "_b.csv" in caplog.text
        and "north/.c.csv" in caplog.text
    )


def test_archive_is_idempotent_preserves_bytes_and_never_overwrites(
    spark, inbox, tmp_path
):
    def archive_inbox():
        return archive_files(
            scan_lines(spark.read, str(inbox)),
            str(inbox),
            str(tmp_path / "old files"),
            RUN_DATE,
        )

    def read_archived_files():
        return sorted(
            path.read_bytes()
            for path in (tmp_path / "old files" / "20260105").iterdir()
        )

    original = b"\xef\xbb\xbfa\r\n\xff no line end"
    compressed = gzip.compress(b"b\n")
    corrected = b"corrected\n"
    (inbox / "ü 1%.csv").write_bytes(original)
    (inbox / "b.csv.gz").write_bytes(compressed)
    assert (archive_inbox(), archive_inbox()) == (2, 0)
    assert read_archived_files() == sorted([original, compressed])

    (inbox / "ü 1%.csv").write_bytes(corrected)
    assert (archive_inbox(), archive_inbox()) == (1, 0)
    assert read_archived_files() == sorted([original, compressed, corrected])


@pytest.mark.parametrize("path", ["", "absent.csv", "*.csv"])
def test_missing_input_raises_file_not_found(spark, inbox, path):
    with pytest.raises(FileNotFoundError):
        scan_pending_lines(spark, f"{inbox}/{path}")
