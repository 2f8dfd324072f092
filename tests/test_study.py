"""End-to-end tests for the study pipeline, reports and CLI."""

import csv

import numpy as np
import pyarrow.parquet as pq
import pytest

from corpuslens import cli, study
from corpuslens.plans import loading, reports
from corpuslens.plans.common import STUDIED_SOURCES
from corpuslens.plans.counts import source_word_matrix
from corpuslens.sources.export import STANDARD_HEADER
from tests import brute_force
from tests.corpus import (
    edge_case_tables,
    generate_topic_articles,
    read_rows,
    write_tables,
)


def read_csv_records(directory) -> list[dict]:
    (csv_path,) = directory.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def read_exported_articles(data_dir: str) -> list[dict]:
    lines = [row["line"] for row in read_rows(data_dir, "article_lines")]
    fields = [
        line.replace('"', "").split(";") for line in lines if line != STANDARD_HEADER
    ]
    return [
        dict(zip(["pub_date", "title", "text", "source"], f))
        for f in fields
        if len(f) >= 4
    ]


@pytest.fixture
def raw_files(tmp_path) -> list[str]:
    lines = [
        STANDARD_HEADER,
        *(";".join(row[1:]) for row in generate_topic_articles(45)),
        "cut;off",
    ]
    (tmp_path / "articles.csv").write_text("\n".join(lines))
    (tmp_path / "events.txt").write_text("id;data\nvote;2024-01-10\nundated;\n")
    return [str(tmp_path / name) for name in ("articles.csv", "events.txt")]


def test_event_map_report_matches_numpy(spark, odd_dir, tmp_path):
    event_rows = edge_case_tables()["news_events"]
    events = [{"event_id": name or None, "event_date": day} for name, day in event_rows]
    _, weeks, matrix = brute_force.to_dense_matrix(
        brute_force.counts_by(
            ((article["source"], event), brute_force.space_words(article["text"]))
            for article, event in brute_force.tag_with_events(
                read_exported_articles(odd_dir), events
            )
        )
    )
    actual = sorted(reports.event_map_report(spark, odd_dir, str(tmp_path)).collect())
    assert [row[:3] for row in actual] == [(*week, "__".join(week)) for week in weeks]
    _, eigenvectors = brute_force.eigendecompose(np.cov(matrix.T, bias=True))
    np.testing.assert_allclose(
        [row[3:] for row in actual], eigenvectors[:, :2], atol=1e-9
    )
    assert len(read_csv_records(tmp_path / "event_map")) == len(weeks)


def test_topics_report_writes_one_summary_per_source(spark, odd_dir, tmp_path):
    actual = sorted(
        reports.source_topics_report(spark, odd_dir, str(tmp_path)).collect()
    )
    expected_counts = brute_force.source_counts(read_exported_articles(odd_dir))
    assert len(actual) == 3 * 8 * 15
    assert all(row.count_all == expected_counts[row.source][row.word] for row in actual)
    for source in STUDIED_SOURCES:
        csv_words = [
            record["word"] for record in read_csv_records(tmp_path / f"topics_{source}")
        ]
        assert csv_words == [row.word for row in actual if row.source == source]


def test_rerun_after_interruption_is_idempotent(
    spark, raw_files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "results"
    command = [
        "study",
        *raw_files,
        str(output_dir),
        "--topics",
        "2",
        "--iterations",
        "5",
    ]

    def read_reports() -> dict:
        return {
            path.parent.name: read_csv_records(path.parent)
            for path in output_dir.glob("*/*.csv")
        }

    def raise_interrupted(*_):
        raise InterruptedError

    cli.main(command)
    initial_reports = read_reports()
    row_counts = {name: len(rows) for name, rows in initial_reports.items()}
    assert row_counts == {
        **{f"topics_{source}": 30 for source in STUDIED_SOURCES},
        **{"event_map": 6, "event_top_words": 60, "unusable_events": 1, "summary": 9},
    }
    quarantine = pq.read_table(output_dir / "articles" / "status=quarantined")
    assert quarantine["line"].to_pylist() == ["cut;off"]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_event_top_words", raise_interrupted)
        cli.main(command)
    assert read_csv_records(output_dir / "summary") == []

    cli.main(command)
    rerun_reports = read_reports()
    assert rerun_reports["event_top_words"] == initial_reports["event_top_words"]
    assert {name: len(rows) for name, rows in rerun_reports.items()} == row_counts


def test_study_supports_custom_input_formats(spark, tmp_path):
    lines = [STANDARD_HEADER, '09.01.2024;t;"a;b c";A', "12.01.2024;t;too late;B"]
    (tmp_path / "articles.csv").write_text("\n".join(lines))
    (tmp_path / "events.txt").write_text("id;data\nvote;10/01/2024\n")
    paths = [str(tmp_path / name) for name in ("articles.csv", "events.txt", "results")]
    options = (
        "--sources A B --iterations 1 --quoted --event-days 1 --event-dates dd/MM/yyyy"
    )
    cli.main(["study", *paths, *options.split()])
    ranking = read_csv_records(tmp_path / "results" / "event_top_words")
    assert [(row["source"], row["word"]) for row in ranking] == [
        ("A", "a;b"),
        ("A", "c"),
    ]


def test_loads_raw_csv_from_data_dir(spark, tmp_path):
    (tmp_path / "event_lines.csv").write_text("id;data\nvote;2024-01-10\n")
    assert loading.load_event_calendar(spark, str(tmp_path)).count() == 14


def test_source_word_matrix_writes_column_labels(
    spark, odd_dir, tmp_path, either_limits
):
    matrix_df = source_word_matrix(spark, odd_dir, str(tmp_path))
    articles = read_rows(odd_dir, "articles")
    sources = sorted(
        {row["source"] for row in articles if (row["text"] or "").split()} - {None}
    )
    assert (
        len(matrix_df.first().counts) == len(sources)
        and not matrix_df.schema["counts"].metadata
    )
    assert [
        record["source"] for record in read_csv_records(tmp_path / "columns")
    ] == sources


def test_study_requires_at_least_two_sources():
    with pytest.raises(ValueError, match="at least two"):
        study.StudySettings(STUDIED_SOURCES[:1])


def test_cli_lists_jobs_with_descriptions(capsys):
    cli.main(["list"])
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert (
        jobs.keys() == cli.discover_jobs().keys()
        and "Kullback" in jobs["source_corpus_divergence"]
    )


def test_cli_runs_job_and_writes_result(spark, odd_dir, tmp_path):
    cli.main(
        ["run", "article_file_audit", odd_dir, "--result", str(tmp_path / "audit")]
    )
    assert pq.read_table(tmp_path / "audit").num_rows == 7


@pytest.mark.parametrize(
    "command", [["article_file_audit", "--output", "x"], ["stream_topics"]]
)
def test_cli_rejects_unexpected_or_missing_output_option(command, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", command[0], "data", *command[1:]])
    assert "--output" in capsys.readouterr().err.splitlines()[-1]


def test_cli_accepts_custom_sources_and_vector_size(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        articles=[
            (1, None, None, "x y", "Le Monde"),
            (2, None, None, "x x x z", "Post"),
        ],
        feature_rows=[(n, [n, n * n, n % 2, n % 3, 1]) for n in range(9)],
    )

    def run_job(job: str, *options: str) -> list[dict]:
        cli.main(["run", job, data_dir, "--result", str(tmp_path / job), *options])
        return pq.read_table(tmp_path / job).to_pylist()

    (contribution,) = run_job(
        "pair_word_contributions", "--source-p", "Le Monde", "--source-q", "Post"
    )
    assert (contribution["word"], contribution["p"], contribution["q"]) == (
        "x",
        0.5,
        0.75,
    )
    assert len(run_job("studied_source_topics", "--sources", "Post")) == 8 * 2
    options = f"--size 5 --components 3 --ascending --output {tmp_path / 'out'}".split()
    assert len(run_job("feature_components", *options)) == 15
    assert [
        row["component"] for row in read_csv_records(tmp_path / "out" / "eigenvalues")
    ] == list("54321")


def test_two_source_study_computes_divergence_in_both_directions(
    spark, tmp_path, caplog
):
    articles = [(1, None, None, "x x y", "A/1"), (2, None, None, "x z z w", "B 2")]
    data_dir = write_tables(tmp_path / "data", articles=articles)
    output_dir = tmp_path / "out"
    actual = sorted(
        reports.two_source_study(
            spark, data_dir, str(output_dir), ["A/1", "B 2"]
        ).collect()
    )
    assert actual[0] == ("A/1", "B 2", 1, pytest.approx(np.log(4)), 16)
    assert actual[1] == ("B 2", "A/1", 1, pytest.approx(np.log(1 / 2) / 3), 24)

    actual = sorted(
        reports.two_source_study(
            spark, data_dir, str(output_dir), ["A/1", "C"]
        ).collect()
    )
    assert actual == [("A/1", "C", 0, None, 16), ("C", "A/1", 0, None, 0)]
    assert (
        "'C' has no words" in caplog.text
        and len(read_csv_records(output_dir / "topics_A%2F1")) == 16
    )
    with pytest.raises(ValueError, match="different"):
        reports.two_source_study(spark, data_dir, str(output_dir), ["C", "C"])
