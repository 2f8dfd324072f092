"""Tests for reading raw input files and writing CSV reports."""

import csv
import gzip
import random
from collections import Counter
from datetime import date

import pytest

from corpuslens.sources.event_list import read_event_list
from corpuslens.sources.export import STANDARD_HEADER, load_export, read_export
from corpuslens.sources.lines import first_line, read_lines, restore_files
from corpuslens.sources.reports import write_report

# A synthetic export with a data quality issue in nearly every line.
EXPORT_LINES = [
    STANDARD_HEADER,
    '"01.01.2024";"t";"a;b";"A"',
    STANDARD_HEADER,
    '"02.01.2024";"t";"c"',
    "",
    '"03.01.2024";"";"say ""d"" \\";"B";"x"',
    '"3.1.2024";t;un"doubled;',
]


def write_lines(path, lines, line_ending="\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_splits_on_every_semicolon_by_default(spark, tmp_path, ending):
    export = read_export(
        spark, write_lines(tmp_path / "export.csv", EXPORT_LINES, ending)
    )
    assert [row[1:] for row in sorted(export.articles.collect())] == [
        (date(2024, 1, 1), '"t"', '"a', "b"),
        (date(2024, 1, 3), '""', '"say ""d"" \\"', "B"),
        (None, "t", 'un"doubled', ""),
    ]
    assert {(row.line, row.reason) for row in export.quarantine.collect()} == {
        (EXPORT_LINES[3], "short"),
        ("", "short"),
    }


def test_quoted_mode_preserves_semicolons_inside_quotes(spark, tmp_path):
    export = read_export(
        spark, write_lines(tmp_path / "export.csv", EXPORT_LINES), quoted=True
    )
    assert [row[1:] for row in sorted(export.articles.collect())] == [
        (date(2024, 1, 1), "t", "a;b", "A"),
        (date(2024, 1, 3), "", 'say "d" \\', "B"),
    ]
    reasons = {row.line: row.reason for row in export.quarantine.collect()}
    assert reasons == {
        EXPORT_LINES[3]: "short",
        "": "short",
        EXPORT_LINES[6]: "malformed",
    }


def test_very_long_quoted_line_is_not_truncated(spark, tmp_path):
    text = 'a "b"; ' * 200_000
    lines = [STANDARD_HEADER, ';;"' + text.replace('"', '""') + '";A' + ";" * 50_000]
    export = read_export(
        spark, write_lines(tmp_path / "export.csv", lines), quoted=True
    )
    assert export.articles.first().text == text


def test_load_reports_every_line_status_and_overwrites_previous_load(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "corpuslens")
    output_dir = str(tmp_path / "articles")
    loaded = load_export(
        spark, write_lines(tmp_path / "first.csv", EXPORT_LINES), output_dir
    )
    status_counts = Counter(row.status for row in loaded.lines.collect())
    assert status_counts == {"header": 2, "quarantined": 2, "loaded": 3}
    assert "{'header': 2, 'quarantined': 2, 'loaded': 3}" in caplog.text
    reloaded = load_export(
        spark, write_lines(tmp_path / "second.csv", EXPORT_LINES[:2]), output_dir
    )
    assert (reloaded.articles.count(), reloaded.quarantine.count()) == (1, 0)


def test_header_is_first_line_of_first_non_empty_file(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 256})
    export_dir = tmp_path / "my export"
    write_lines(export_dir / "0.csv", [])
    write_lines(export_dir / "1 [a].csv", ["head", *["filler"] * 200])
    write_lines(export_dir / "2.csv", ["larger"] * 900)
    (export_dir / "3.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    lines_df = read_lines(spark, str(export_dir))
    assert (first_line(lines_df), lines_df.count()) == ("head", 1102)


def test_restored_files_contain_all_lines_with_header_first(spark, tmp_path):
    rows = [(9, " z "), (3, "head"), (4, ""), (7, "head"), (5, "#  \x85")]
    numbered_df = spark.createDataFrame(rows, "line_no long, line string")
    lines_df = read_lines(spark, restore_files(numbered_df, str(tmp_path / "restored")))
    assert first_line(lines_df) == "head"
    assert Counter(row.line for row in lines_df.collect()) == Counter(
        line for _, line in rows
    )


def test_restored_lines_preserve_byte_order_marks(spark, tmp_path):
    rows = [(line_no, f"\ufeff{line_no}") for line_no in range(9)]
    numbered_df = spark.createDataFrame(rows, "line_no long, line string")
    lines_df = read_lines(spark, restore_files(numbered_df, str(tmp_path / "restored")))
    assert sorted(row.line for row in lines_df.collect()) == [line for _, line in rows]


def test_events_are_read_by_header_name(spark, tmp_path):
    lines = [
        'note;"data";id',
        'x;"2024-01-10";" a b"',
        "x;2024-02-30;c",
        "x;2024-01-11;",
        "x",
    ]
    event_list = read_event_list(spark, write_lines(tmp_path / "events.txt", lines))
    assert event_list.events.collect() == [(" a b", date(2024, 1, 10))]
    reasons = dict(event_list.unusable.collect())
    assert reasons == {lines[2]: "bad_date", lines[3]: "no_id", "x": "no_id"}


def test_event_date_format_is_configurable(spark, tmp_path):
    path = write_lines(tmp_path / "events.txt", ["id;data", "a;10.01.2024"])
    assert read_event_list(spark, path, "dd.MM.yyyy").events.collect() == [
        ("a", date(2024, 1, 10))
    ]


@pytest.mark.parametrize("lines", [["id;date", "a;2024-01-10"], ["data"], []])
def test_event_list_missing_required_columns_is_rejected(spark, tmp_path, lines):
    with pytest.raises(ValueError, match="lacks"):
        read_event_list(spark, write_lines(tmp_path / "events.txt", lines))


@pytest.mark.parametrize("separator", [",", ";"])
def test_report_round_trips_arbitrary_text(spark, tmp_path, separator):
    rng = random.Random(5)
    alphabet = 'a",; \t\n\r\\#\x00\x1f\ufeff \U0001f600'
    texts = [None, "", "NA", "null", "\\N", '""']
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(3000)
    ]
    rows = [(text, i, rng.random() / 10**9, text) for i, text in enumerate(texts)]
    input_df = spark.createDataFrame(
        rows, "first string, number long, share double, last string"
    )
    report_df = write_report(input_df, str(tmp_path / "report"), separator=separator)
    assert sorted(report_df.collect(), key=lambda row: row.number) == rows


def test_small_report_is_a_single_sorted_standard_csv(spark, tmp_path):
    df = spark.createDataFrame(
        [(2, 'say "b", c'), (1, " a")], "position int, word string"
    )
    write_report(df, str(tmp_path), ["position"])
    (report_path,) = tmp_path.glob("*.csv")
    expected = [["position", "word"], ["1", " a"], ["2", 'say "b", c']]
    assert list(csv.reader(report_path.read_text().splitlines())) == expected
