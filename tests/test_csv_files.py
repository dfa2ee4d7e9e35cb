"""Tests for reading and exporting CSV files on disk."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from basketry.cli import main
from basketry.operators.report_views import summarise_report_files
from basketry.sources.csv_files import (
    export_csv,
    export_csv_per_group,
    read_export,
    read_lines,
)
from basketry.sources.deliveries import read_basket_csv, read_official_csv
from tests.support import assert_rows, make_df, make_session

SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def read_exported_files(export_dir):
    paths = sorted(Path(export_dir).glob("*.csv"))
    return [list(csv.reader(path.read_text().splitlines())) for path in paths]


def test_export_is_sorted_across_files_and_numbered_in_file_order(spark, tmp_path):
    session = make_session(spark, SMALL_PARTITION_SETTINGS)
    df = session.range(500).selectExpr("id * 7 % 500 AS key", "1 / (id + 3) AS level")
    export_csv(df, str(tmp_path), ["key"])

    parts = read_exported_files(tmp_path)
    assert len(parts) > 1 and all(part[0] == ["key", "level"] for part in parts)
    assert [int(row[0]) for part in parts for row in part[1:]] == list(range(500))
    actual = read_export(session, str(tmp_path), df.schema, numbered=True).collect()
    assert sorted(actual) == sorted(
        (key, level, key + 1) for key, level in df.collect()
    )


def test_export_overwrite_removes_stale_files(spark, tmp_path):
    export_csv(spark.range(0, 100, 1, 5), str(tmp_path))
    export_csv(
        make_df(spark, "year bigint, a double, b double", [(2020, 1.0, None)]),
        str(tmp_path),
    )
    assert read_exported_files(tmp_path) == [[["year", "a", "b"], ["2020", "1.0", ""]]]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for output_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(output_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_partitioned_export_writes_one_file_per_small_group(spark, tmp_path):
    df = spark.range(20).selectExpr("id AS key", "-id AS value")
    export_dir = tmp_path / "export"
    df.selectExpr("key + 10 AS key", "value").write.partitionBy("key").csv(
        str(export_dir)
    )
    export_csv_per_group(df, str(export_dir), "key", "value", ["value"])

    partition_dirs = {f"key={key}" for key in range(20)}
    assert {path.name for path in export_dir.iterdir()} == {"_SUCCESS", *partition_dirs}
    for key in range(20):
        assert [path.suffix for path in (export_dir / f"key={key}").iterdir()] == [
            ".csv"
        ]
        assert read_exported_files(export_dir / f"key={key}") == [
            [["value"], [str(-key)]]
        ]
    df.write.parquet(f"{tmp_path}/table")
    assert any(
        (tmp_path / "table").glob(".part-*.crc")
    ), "other writes keep their checksums"


def test_export_round_trips_text_and_resolves_columns_by_name(spark, tmp_path):
    texts = [" padded ", 'a "15", b', "back\\slash", "#first", "größe 特価", None]
    df = make_df(
        spark, "text string, number bigint", [(text, i) for i, text in enumerate(texts)]
    )
    export_csv(df, str(tmp_path))
    assert_rows(
        read_export(spark, str(tmp_path), df["number", "text"].schema), enumerate(texts)
    )


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 9 == 0 else f"line {line_no}" for line_no in range(1, 400)]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(lines))
    lines_df = read_lines(make_session(spark, SMALL_PARTITION_SETTINGS), str(tmp_path))
    assert_rows(lines_df.drop("file_path"), list(enumerate(lines, start=1)) * 2)


def test_read_lines_is_consistent_for_few_and_many_files(spark, tmp_path):
    # These file contents are synthetic edge cases.
    contents = {
        "marked 100%.csv": "\ufeffa\r\n\ufeffb\rc größe\n\n".encode(),
        "unended.TXT": b"\na\nb",
        "blank.csv": b"\n",
        "only_mark.csv": "\ufeff".encode(),
        "empty.csv": b"",
        "_hidden.csv": b"a\n",
        "packed.csv.gz": gzip.compress(b"a\nb\n"),
        "large.csv": b"".join(b"%999d\n" % i for i in range(1100)),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    session = make_session(spark, {"spark.sql.files.maxPartitionBytes": "300k"})
    few_files_df = read_lines(session, str(tmp_path))
    expected = sorted(few_files_df.collect())
    assert len(expected) == 3 + 3 + 1 + 2 + 1100

    for i in range(150):
        (tmp_path / f"{i}.csv").write_text("filler\n")
    many_files_df = read_lines(session, str(tmp_path))
    rows = many_files_df.collect()
    assert (
        many_files_df.dtypes == few_files_df.dtypes and len(rows) == len(expected) + 150
    )
    assert sorted(row for row in rows if row.line_text != "filler") == expected


def test_input_columns_resolve_by_position_regardless_of_header(spark, tmp_path):
    (tmp_path / "basket.csv").write_bytes(
        b'\xef\xbb\xbfx,y\r\n"rent, flat",,100,0.5\r\n\r\n'
    )
    (tmp_path / "official.csv").write_text("a,b,c\n2020,1.0,\n")
    basket_df = read_basket_csv(spark, f"{tmp_path}/basket.csv", years=[2020])
    assert basket_df.columns == ["item", "category", "price_2020", "weight_2020"]
    assert_rows(basket_df, [("rent, flat", None, 100, 0.5)])
    assert_rows(read_official_csv(spark, f"{tmp_path}/official.csv"), [(2020, 1, None)])


def test_malformed_value_raises_even_when_column_is_unused(spark, tmp_path):
    (tmp_path / "basket.csv").write_text("header\nrent,home,100,1\nlunch,food,$10,1\n")
    with pytest.raises(SparkRuntimeException, match="line 3: not_a_number"):
        read_basket_csv(spark, str(tmp_path), years=[2020]).count()


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_official_csv(spark, f"{tmp_path}/absent.csv")


def test_report_summary_uses_per_file_headers(spark, tmp_path, capsys):
    header = b"\r\nofficial_index , year,index_fixed\r\n"
    (tmp_path / "a.csv").write_bytes(
        header + b"1,2020,n/a\r\n1.25, 2021 ,1.0\r\n1.5,2022,1.54\r\n"
    )
    (tmp_path / "b.csv").write_bytes(header)
    expected = [
        (3, 4, 1.54, "2022", "0.040", "—", "54.0%", "—", "20.0%"),
        (0, 0, *[None] * 7),
    ]
    assert_rows(
        summarise_report_files(spark, str(tmp_path)).drop("file_path"), expected
    )
    assert (
        main(["reports", f"{tmp_path}/a.csv"]) == 0
        and "54.0%" in capsys.readouterr().out
    )
    with pytest.raises(FileNotFoundError):
        summarise_report_files(spark, f"{tmp_path}/absent")
