"""Test per-site boilerplate removal."""

from corpuslens.llm import jobs, jobs_sql
from corpuslens.llm.line_dedup import BoilerplateConfig, drop_boilerplate, url_host
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    table,
    with_conflicting_columns,
)

HALF_RATIO_CONFIG = BoilerplateConfig(max_ratio=0.5, min_pages=2)


def run_line_dedup(spark, pages):
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs = table(spark, rows, "doc_id long, site string, text string")
    result = collect_sorted_by_id(
        drop_boilerplate(
            with_conflicting_columns(docs, "n_dropped_lines", "lines"),
            "site",
            HALF_RATIO_CONFIG,
        )
    )
    assert_conflicting_columns_preserved(result)
    return [(row.text, row.n_dropped_lines) for row in result]


def test_job_matches_reference_sql(spark, odd_corpus, medium_sample_dir):
    for data_dir in (odd_corpus, medium_sample_dir):
        result = jobs.line_dedup(spark, data_dir).toArrow()
        assert_same_rows(result, run_sql(jobs_sql.TEXTS_WITHOUT_BOILERPLATE, data_dir))
    assert sum(result["n_dropped_lines"].to_pylist()) > 50


def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark, either_limits):
    pages = [
        ("a", "menu\none\n\ntie\nmenu"),
        ("a", " menu\r\ntie\n"),
        ("a", "menu"),
        ("a", "four"),
    ]
    pages += [("b", "menu\nmenu\nfive"), ("b", "six"), ("tiny", "only page")]
    assert run_line_dedup(spark, pages) == [
        ("one\n\ntie", 2),
        ("tie\n", 1),
        ("", 1),
        ("four", 0),
        ("menu\nmenu\nfive", 0),
        ("six", 0),
        ("only page", 0),
    ]


def test_duplicate_pages_keep_their_content(spark):
    pages = [("a", "story\nfooter")] * 9 + [("a", "other\nfooter")]
    assert run_line_dedup(spark, pages) == [("story", 1)] * 9 + [("other", 1)]


def test_drops_all_boilerplate_lines_for_any_list_length(spark):
    lengths = [*range(1, 18), 150_000]
    menus = {
        length: "\n".join(f"entry {n}" for n in range(length)) for length in lengths
    }
    pages = [
        (f"site {n}", f"{menus[n]}\n{body}") for n in lengths for body in ("one", "two")
    ]
    assert run_line_dedup(spark, pages) == [
        (body, n) for n in lengths for body in ("one", "two")
    ]


def test_rows_with_null_site_or_text_are_unchanged(spark):
    pages = [
        (None, "x\n1"),
        (None, "x\n2"),
        ("a", None),
        ("a", "x\n3"),
        ("a", "x\n4"),
        ("a", ""),
    ]
    expected = [("x\n1", 0), ("x\n2", 0), (None, 0), ("3", 1), ("4", 1), ("", 0)]
    assert run_line_dedup(spark, pages) == expected


def test_url_host_extracts_normalized_host(spark):
    urls = [
        "HTTPS://WWW.Example.com:8/a?b",
        "http://u:p@m.example.org#x",
        "no url",
        "",
        None,
    ]
    pages = table(spark, enumerate(urls), "page_id long, url string")
    hosts = [
        row[1] for row in collect_sorted_by_id(pages.select("page_id", url_host("url")))
    ]
    assert hosts == ["example.com", "m.example.org", None, None, None]
