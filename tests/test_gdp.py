import json
import logging
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from siftwork.plans.gdp import etl, extract, latest, queries
from siftwork.plans.gdp.reports import region_top_five
from siftwork.sources.tables import SCHEMAS, create_small_dataframe, read_table
from siftwork.streaming.feeds import read_table_stream
from tests import brute_force
from tests.awkward_rows import EDGE_CASE_ROWS, HEADER, gdp_table
from tests.support import assert_rows, write_feed_files, fails_after_writing, settings


def read_inputs(spark, data_dir):
    return read_table(spark, data_dir, "gdp_pages"), read_table(
        spark, data_dir, "country_regions"
    )


def create_single_page_df(spark, html):
    return create_small_dataframe(
        spark, [(1, "u", datetime(2025, 1, 1), 200, html)], SCHEMAS["gdp_pages"]
    )


def expected_economies(data_dir):
    return [
        (page.page_id, position, *row)
        for page in brute_force.gdp_pages(data_dir)
        for position, row in enumerate(brute_force.economies(data_dir, page))
    ]


def test_page_validation(spark, data_dir):
    expected = []
    for page in brute_force.gdp_pages(data_dir):
        imf_header = brute_force.find_header_by_prefix(page, "IMF")
        error_conditions = {
            "http_error": page.http_status >= 400,
            "no_table": page.caption is None,
            "no_rows": not page.header,
            "no_imf_column": imf_header is None,
            "no_country_column": "Country/Territory" not in page.header,
        }
        status = next(
            (name for name, failed in error_conditions.items() if failed), "ok"
        )
        timestamp = page.fetched_at.strftime("%Y-%B-%d-%H-%M-%S")
        expected.append(
            (
                page.page_id,
                timestamp,
                status,
                page.caption,
                imf_header,
                page.caption and len(page.records),
            )
        )
    # Some edge-case pages have fetch times that fall in this time zone's DST gap.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows(queries.page_validation(spark, data_dir), expected)


def test_table_records(spark, data_dir):
    expected = [
        (page.page_id, row_no, *cell)
        for page in brute_force.gdp_pages(data_dir)
        for row_no, record in enumerate(page.records, 1)
        for cell in record.items()
    ]
    assert_rows(queries.table_records(spark, data_dir), expected)


def test_source_columns(spark, data_dir):
    expected = [
        (
            page.page_id,
            row_no,
            record.get("Country/Territory"),
            *map(brute_force.amount, map(record.get, headers)),
        )
        for page in brute_force.gdp_pages(data_dir)
        for headers in [
            [
                brute_force.find_header_by_prefix(page, prefix)
                for prefix in ("IMF", "Trade Bank", "Statistics Union")
            ]
        ]
        for row_no, record in enumerate(page.records, 1)
    ]
    assert_rows(queries.source_columns(spark, data_dir), expected)


def test_region_lookup(spark, data_dir):
    pages = brute_force.gdp_pages(data_dir)
    counts = Counter(
        record.get("Country/Territory") for page in pages for record in page.records
    )
    expected = [
        (name, n, *brute_force.region_of(data_dir, name))
        for name, n in counts.items()
        if name is not None
    ]
    assert_rows(queries.region_lookup(spark, data_dir), expected)


def test_json_job(spark, data_dir):
    assert_rows(queries.etl_json(spark, data_dir), expected_economies(data_dir))


def test_threshold_report(spark, data_dir):
    expected = [row for row in expected_economies(data_dir) if row[-1] >= 100]
    assert_rows(queries.threshold_report(spark, data_dir), expected)


def test_table_job(spark, data_dir):
    expected = [
        (page.page_id, *row, position)
        for page in brute_force.gdp_pages(data_dir)
        for position, row in enumerate(
            brute_force.top_five_mean_by_region(brute_force.economies(data_dir, page))
        )
    ]
    assert_rows(queries.etl_region_top_five(spark, data_dir), expected)


def test_continent_reports(spark, data_dir, capsys):
    expected = []
    for page in brute_force.gdp_pages(data_dir):
        economies = brute_force.economies(data_dir, page)
        rows = [
            (country, brute_force.region_of(data_dir, country)[1], gdp)
            for country, _, gdp in economies
        ]
        ranking = brute_force.top_five_mean_by_region(
            [row for row in rows if row[1] is not None]
        )
        reports = {
            "large": [row for row in rows if row[2] >= 100],
            "unplaced": [row for row in rows if row[1] is None],
            "regions": [(None, region, mean) for region, _, mean in ranking],
        }
        expected += [
            (page.page_id, name, position, *row)
            for name in reports
            for position, row in enumerate(reports[name])
        ]
    assert_rows(queries.continent_reports(spark, data_dir, "my_economies"), expected)
    assert spark.table("my_economies").count() == len(expected_economies(data_dir))
    assert capsys.readouterr().out.count("|page_id|") == 3


def test_parses_known_gdp_cell_formats(spark, awkward_dir):
    cells = [
        "1,234,567",
        "99,996",
        "45,600 (2024)",
        "7,000<sup>[n 1]</sup>",
        "1,015",
        "125",
        "—N/a",
        "1d",
        "",
    ]
    page = create_single_page_df(
        spark, gdp_table(HEADER, "World|5", *(f"Arvia|{cell}" for cell in cells))
    )
    economies = extract.economies(
        extract.extract_gdp_figures(page), read_inputs(spark, awkward_dir)[1]
    )
    assert_rows(
        economies.select("position", "gdp_usd_billion"),
        enumerate([1234.57, 100.0, 45.6, 7.0, 1.01, 0.12]),
    )


@pytest.mark.parametrize(
    ("keep_unknown", "regions"), [(True, ["Asia", "Atlantis"]), (False, ["Asia"])]
)
def test_unmatched_country_becomes_own_region_or_is_excluded(
    spark, awkward_dir, keep_unknown, regions
):
    figures = extract.extract_gdp_figures(
        create_single_page_df(spark, gdp_table(HEADER, "Arvia|2,000", "Atlantis|1,000"))
    )
    report = region_top_five(
        extract.economies(figures, read_inputs(spark, awkward_dir)[1], keep_unknown)
    )
    assert_rows(report.select("position", "region"), enumerate(regions))


def test_parses_nested_tables_and_omitted_end_tags(spark):
    target_table = "<table><caption>Sales by town</caption><tr><th>Town<th>Sum<tr><td>A<table><tr><td>b</table><td>1</table>"
    layout = extract.TableLayout("Sales", "BY TOWN", "sum", "Town")
    page = extract.parse_pages(
        create_single_page_df(spark, f"<table><tr><td>{target_table}<td>menu</table>"),
        layout,
    ).first()
    assert (page.status, page.header, page.records) == (
        "ok",
        ["Town", "Sum"],
        [["Ab", "1"]],
    )


@pytest.mark.parametrize("run", [etl.run_json_etl, etl.run_table_etl])
def test_rerun_overwrites_all_outputs(spark, awkward_dir, tmp_path, caplog, run):
    pages, regions = read_inputs(spark, awkward_dir)
    first_run = run(pages, regions, str(tmp_path))
    rejection_reasons = {
        "http_error",
        "no_table",
        "no_rows",
        "no_imf_column",
        "no_country_column",
    }
    assert {
        page.status for page in first_run.rejected_pages.collect()
    } == rejection_reasons

    with caplog.at_level(logging.INFO, "siftwork"):
        second_run = run(
            create_single_page_df(
                spark, gdp_table(HEADER, "Éland|200,000", "Éland|10")
            ),
            regions,
            str(tmp_path),
        )
    assert_rows(
        second_run.economies,
        [(1, 0, "Éland", "Africa", 200.0), (1, 1, "Éland", "Africa", 0.01)],
    )
    assert_rows(second_run.large_economies, [(1, 0, "Éland", "Africa", 200.0)])
    assert_rows(second_run.region_top_five, [(1, "Africa", 2, 100.01, 0)])
    assert second_run.rejected_pages.isEmpty()
    assert re.fullmatch(
        r"\d{4}-[A-Z][a-z]+(-\d\d){4}, GDP job ended", caplog.messages[-1]
    )


def test_strict_run_fails_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(etl.UnusablePageError, match="Page 6 .* no_rows"):
        etl.run_json_etl(*read_inputs(spark, awkward_dir), str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_export_is_readable_as_plain_json(spark, awkward_dir, tmp_path):
    etl.export_economies(*read_inputs(spark, awkward_dir), str(tmp_path / "out"))
    file_contents = [file.read_text("utf-8") for file in tmp_path.glob("out/part-*")]
    exported_rows = [
        tuple(record.values()) for text in file_contents for record in json.loads(text)
    ]
    assert sorted(exported_rows) == sorted(expected_economies(awkward_dir))
    assert any("Côte d'Or" in text for text in file_contents)


def test_merge_latest_figures_is_order_independent_and_idempotent(
    spark, data_dir, tmp_path
):
    pages, regions = read_inputs(spark, data_dir)
    for remainder in (1, 0, 1):
        latest.merge_latest_figures(
            pages.filter(col("page_id") % 2 == remainder), regions, str(tmp_path)
        )
    assert_rows(
        latest.read_latest_figures(spark, str(tmp_path)),
        brute_force.get_latest_figures(data_dir),
    )


def test_reports_reflect_latest_page_after_crash_recovery(spark, awkward_dir, tmp_path):
    pages = EDGE_CASE_ROWS["gdp_pages"]
    job_dir = str(tmp_path / "job")
    feed_dir = write_feed_files(tmp_path / "feed", "gdp_pages", pages[3:], pages[2:3])

    def refresh():
        latest.refresh_reports(
            read_table_stream(spark, feed_dir, "gdp_pages", 1),
            read_inputs(spark, awkward_dir)[1],
            job_dir,
        )

    with fails_after_writing(version=1):
        refresh()
    write_feed_files(tmp_path / "feed", "gdp_pages", pages[:2])
    refresh()
    assert_rows(
        latest.read_current_reports(spark, job_dir),
        brute_force.get_current_reports(awkward_dir),
    )
