import csv
import logging
import os

import pytest

from siftwork import cli
from siftwork.plans.reviews.collection import ReviewFiles
from tests.awkward_rows import EDGE_CASE_ROWS, HEADER, gdp_table
from tests.support import assert_rows, write_feed_files, records

COMMANDS = [
    "gdp-etl --data {data} --table gdp_from_the_command_line",
    "gdp-reports --data {data}",
    "gdp-merge --data {data}",
    "gdp-refresh {gdp_pages} --data {data}",
    "review-study --data {data} --from-pages --reuse tablet",
    "review-collect {review_pages} --quota 2",
    "review-dedup {review_blocks}",
    "review-progress {review_blocks}",
    "review-daily {review_blocks} --files-per-batch 1",
    "tweet-ingest {here}/dump.csv --one-per-line",
    "tweet-clouds --csv {here}/dump.csv --stop-words {here}/stop.txt --sample-size 2",
    "tweet-classify --data {data}",
    "tweet-daily {tweets} --data {data}",
    "car-profile --data {data}",
    "shop-reports --data {data}",
    "shop-changes --data {data}",
    "shop-load --data {data}",
    "query shop.summaries.order_totals --data {data}",
]


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    (tmp_path / "dump.csv").write_text("4,1,,,someone,the made-up post\n")
    (tmp_path / "stop.txt").write_text("the\n")
    feeds = {
        name: write_feed_files(tmp_path / name, name, rows)
        for name, rows in EDGE_CASE_ROWS.items()
    }

    def run_command(command, out="out", **feed_overrides):
        argv = [
            arg.format(data=awkward_dir, here=tmp_path, **feeds | feed_overrides)
            for arg in command.split()
        ]
        options = cli.parse([*argv, "--out", str(tmp_path / out)])
        return options.job(spark, options)

    return run_command


def test_every_job_has_an_example_command():
    assert [command.split()[0].replace("-", "_") for command in COMMANDS] == [
        job.__name__ for job in cli.JOBS
    ]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_job_writes_and_returns_rows(run, tmp_path, command):
    assert not run(command).isEmpty() and list(tmp_path.glob("out/**/part-*"))


def test_period_and_quota_options_are_passed_to_job(run):
    period_args = "--period old:1400-01-01:2022-12-31 --period new:2023-01-01:"
    progress_df = run("review-progress {review_blocks} --quota 7 " + period_args)
    phone_df = progress_df.filter("app_id = 'a' AND device = 'phone'").select(
        "period", "n_admitted", "is_full"
    )
    assert_rows(phone_df, [("old", 2, False), ("new", 7, True)])


def test_gdp_job_reads_local_html_file(run, tmp_path):
    (tmp_path / "page.html").write_text(
        "<html>\n" + gdp_table(HEADER, "Éland|3,000", "Éland|\n1,000"), "utf-8"
    )
    report_df = run("gdp-etl --data {data} --html {here}/page.html --strict")
    assert_rows(report_df.drop("page_id"), [("Africa", 2, 2.0, 0)])


def test_study_reads_exported_reviews_in_file_order(run, tmp_path):
    lines = [
        "date,rating,period,content",
        "2026-01-02,5.0,,",
        '2026-01-01,,,"a\nb"',
        "2026-01-01,1.0,,c",
        "never,1,,d",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    export_args = "--export phone {here}/export.csv --export tablet {here}/export.csv"
    assert_rows(
        run("review-study --data {data} --app mine --quota 2 " + export_args),
        [("mine", "원복_완료_후", "positive", 2)],
    )


def test_tweet_job_runs_without_lexicon(run):
    assert_rows(
        run("tweet-clouds --data {here} --csv {here}/dump.csv").select("term"),
        [("madeup",), ("post",)],
    )


STREAMING_COMMANDS = [
    (command, table)
    for command in COMMANDS
    for table in EDGE_CASE_ROWS
    if f"{{{table}}}" in command
]


@pytest.mark.parametrize(
    ("command", "table"),
    STREAMING_COMMANDS,
    ids=[command.split()[0] for command, _ in STREAMING_COMMANDS],
)
def test_stream_processes_late_arriving_file_exactly_once(
    run, tmp_path, command, table
):
    rows = EDGE_CASE_ROWS[table]
    late_feed = {table: write_feed_files(tmp_path / "late", table, [])}
    assert run(command, "late_out", **late_feed).isEmpty()
    write_feed_files(tmp_path / "late", table, rows)
    os.utime(
        tmp_path / "late/1.parquet",
        (os.path.getmtime(tmp_path / "late/0.parquet") - 366 * 86_400,) * 2,
    )
    expected = run(command).collect()
    for _ in range(2):
        assert_rows(run(command, "late_out", **late_feed), expected)


LINE_BREAK_TEXTS = ["a\r\nb", "a\rb", "a\nb", "a\n\r", "plain"]


@pytest.mark.parametrize("first", range(3))
@pytest.mark.parametrize(
    ("line_end", "option"), [("\n", ""), ("\r\n", ""), ("\r", "--line-end cr")]
)
def test_csv_jobs_preserve_embedded_line_breaks(
    spark, run, tmp_path, first, line_end, option
):
    texts = LINE_BREAK_TEXTS[first:] + LINE_BREAK_TEXTS[:first]

    def write_csv(filename, rows):
        with open(tmp_path / filename, "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(rows)

    write_csv(
        "breaks.csv",
        [(4, tweet_id, "", "", "someone", text) for tweet_id, text in enumerate(texts)],
    )
    assert_rows(
        run("tweet-ingest {here}/breaks.csv " + option).select("tweet_id", "text"),
        enumerate(texts),
    )
    write_csv(
        "export.csv",
        [
            ("date", "rating", "period", "content"),
            *(("2026-01-02", 5, "", text) for text in texts),
        ],
    )
    run("review-study --data {data} --export phone {here}/export.csv " + option)
    assert_rows(
        ReviewFiles(spark, f"{tmp_path}/out/reviews").read().select("content"),
        zip(texts),
    )


@pytest.mark.parametrize(
    ("option", "regions"),
    [("", ["Atlantis", "Asia", "Africa"]), ("--drop-unknown", ["Asia", "Africa"])],
)
def test_regions_are_sorted_by_rank_with_or_without_unknown_countries(
    run, tmp_path, option, regions
):
    (tmp_path / "page.html").write_text(
        gdp_table(HEADER, "Éland|1,000", "Atlantis|3,000", "Arvia|2,000"), "utf-8"
    )
    report_df = run("gdp-etl --data {data} --html {here}/page.html " + option).orderBy(
        "region"
    )
    assert [row.region for row in cli.sort_by_rank(report_df).collect()] == regions


def test_reports_and_collected_counts_are_logged(run, caplog):
    with caplog.at_level(logging.INFO, "siftwork"):
        run("shop-reports --data {data}")
        period, n_reviews = (
            run("review-collect {review_pages}", "collector")
            .groupBy("period")
            .sum()
            .first()
        )
    assert "Report countries started: SELECT DISTINCT country" in caplog.text
    assert "Report countries ended" in caplog.text
    assert f"{period}: {n_reviews} reviews" in caplog.text


def test_applies_changes_from_custom_script(run, tmp_path, awkward_dir):
    (tmp_path / "mine.toml").write_text(
        '[[statement]]\ndelete = "Shop_Customers"\nwhere = "country = \'Mexico\'"'
    )
    n_mexico_customers = sum(
        row.country == "Mexico" for row in records(awkward_dir, "shop_customers")
    )
    result_df = run("shop-changes --data {data} --script {here}/mine.toml")
    assert_rows(result_df, [(0, "delete", "shop_customers", n_mexico_customers)])
