"""Run a job from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from siftwork.operators.admission import Period
from siftwork.operators.lexicon import ENGLISH_STOP_TAG, filter_forms_by_tag
from siftwork.plans.cars.profile import read_car_csv, run_profile
from siftwork.plans.gdp import etl, latest
from siftwork.plans.reviews import fields, monitors
from siftwork.plans.reviews.collection import (
    DEFAULT_RULES,
    CollectionRules,
    PageCollector,
)
from siftwork.plans.reviews.study import run_study
from siftwork.plans.shop.integrity import run_load
from siftwork.plans.shop.maintenance import run_changes
from siftwork.plans.shop.sql_reports import run_reports
from siftwork.plans.tweets import clouds, daily, dump, sentiment, terms
from siftwork.progress import logger
from siftwork.session import build_session
from siftwork.sources.html_files import read_html_files
from siftwork.sources.outputs import write_report
from siftwork.sources.storage import exists, scratch_folder
from siftwork.sources.tables import (
    create_small_dataframe,
    read_table,
    repartition_small_input,
)
from siftwork.streaming.feeds import read_table_stream

Options = argparse.Namespace

_LINE_ENDS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}


def _table(spark: SparkSession, options: Options, name: str) -> DataFrame:
    return repartition_small_input(read_table(spark, options.data, name))


def _read_input_stream(spark: SparkSession, options: Options, name: str) -> DataFrame:
    return read_table_stream(spark, options.feed, name, options.files_per_batch)


def _get_collection_rules(options: Options) -> CollectionRules:
    return CollectionRules(options.period or DEFAULT_RULES.periods, options.quota)


def _get_csv_options(options: Options) -> dict:
    return {
        "line_end": _LINE_ENDS.get(options.line_end),
        "quoted_line_breaks": not options.one_per_line,
    }


def _load_gdp_inputs(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame, str]:
    pages = (
        read_html_files(spark, options.html)
        if options.html
        else _table(spark, options, "gdp_pages")
    )
    return pages, _table(spark, options, "country_regions"), options.out


def _read_tweets(spark: SparkSession, options: Options) -> DataFrame:
    if options.csv:
        return repartition_small_input(
            dump.read_dump(spark, options.csv, **_get_csv_options(options))
        )
    return _table(spark, options, "tweets")


def _load_stop_words(spark: SparkSession, options: Options) -> DataFrame:
    """Load stop words from the given file, falling back to the lexicon and then to Spark's English list."""
    if options.stop_words:
        return spark.read.text(options.stop_words).toDF("form")
    if exists(spark, f"{options.data}/lexicon.parquet"):
        return filter_forms_by_tag(_table(spark, options, "lexicon"), ENGLISH_STOP_TAG)
    logger.warning(
        "There is no lexicon in %s; using Spark's English stop words", options.data
    )
    return create_small_dataframe(
        spark, zip(StopWordsRemover.loadDefaultStopWords("english")), "form string"
    )


def gdp_etl(spark: SparkSession, options: Options) -> DataFrame:
    """Load GDP figures from stored pages, and report large economies and regional averages."""
    etl_options = {"strict": options.strict, "keep_unknown": not options.drop_unknown}
    if options.table:
        return etl.run_table_etl(
            *_load_gdp_inputs(spark, options), table=options.table, **etl_options
        ).region_top_five
    return etl.run_json_etl(
        *_load_gdp_inputs(spark, options), **etl_options
    ).region_top_five


def gdp_reports(spark: SparkSession, options: Options) -> DataFrame:
    """Print large economies, countries without a known continent, and the continent ranking."""
    reports = etl.run_continent_reports(
        *_load_gdp_inputs(spark, options), table=options.table or etl.DEFAULT_TABLE
    )
    return reports.groupBy("report").count()


def gdp_merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge a batch of pages into the table of latest GDP figures."""
    pages = _table(spark, options, "gdp_pages")
    regions = _table(spark, options, "country_regions")
    latest.merge_latest_figures(pages, regions, options.out)
    return latest.read_latest_figures(spark, options.out)


def gdp_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Update each source's regional report from newly arrived pages."""
    regions = _table(spark, options, "country_regions")
    latest.refresh_reports(
        _read_input_stream(spark, options, "gdp_pages"), regions, options.out
    )
    return latest.read_current_reports(spark, options.out)


def review_study(spark: SparkSession, options: Options) -> DataFrame:
    """Collect reviews, merge them across devices and score distinctive terms."""
    if options.from_pages:
        reviews = fields.parse_page_reviews(_table(spark, options, "review_pages"))
        arrival_columns = fields.PAGE_ARRIVAL_COLUMNS
    elif options.export:
        reviews = fields.read_exported_reviews(
            spark, options.app, dict(options.export), _LINE_ENDS.get(options.line_end)
        )
        arrival_columns = fields.BLOCK_ARRIVAL_COLUMNS
    else:
        reviews = fields.parse_block_reviews(_table(spark, options, "review_blocks"))
        arrival_columns = fields.BLOCK_ARRIVAL_COLUMNS
    lexicon = _table(spark, options, "lexicon")
    return run_study(
        reviews,
        arrival_columns,
        lexicon,
        options.out,
        _get_collection_rules(options),
        options.reuse,
    ).review_counts


def review_collect(spark: SparkSession, options: Options) -> DataFrame:
    """Write eligible reviews from newly arrived pages to the CSV output."""
    collector = PageCollector(spark, options.out, _get_collection_rules(options))
    collector.run(_read_input_stream(spark, options, "review_pages"))
    return collector.progress.read()


def review_dedup(spark: SparkSession, options: Options) -> DataFrame:
    """Deduplicate incoming reviews, storing the first occurrence of each."""
    monitors.deduplicate(
        _read_input_stream(spark, options, "review_blocks"), options.out
    )
    return monitors.unique_reviews_table(spark, options.out).read()


def review_progress(spark: SparkSession, options: Options) -> DataFrame:
    """Update each feed's quota progress."""
    monitors.track_progress(
        _read_input_stream(spark, options, "review_blocks"),
        options.out,
        _get_collection_rules(options),
    )
    return monitors.quota_progress(spark, options.out, _get_collection_rules(options))


def review_daily(spark: SparkSession, options: Options) -> DataFrame:
    """Update the daily counts of positive and negative reviews."""
    monitors.count_daily_sentiment(
        _read_input_stream(spark, options, "review_blocks"), options.out
    )
    return monitors.daily_sentiment_table(spark, options.out).read()


def tweet_ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest a CSV dump into the tweets table in the output folder."""
    return dump.ingest_dump(
        spark, options.dump, options.out, **_get_csv_options(options)
    )


def tweet_clouds(spark: SparkSession, options: Options) -> DataFrame:
    """Write the label balance, top terms and word cloud weights."""
    inputs = _read_tweets(spark, options), _load_stop_words(spark, options), options.out
    return clouds.run_clouds(
        *inputs, sample_size=options.sample_size, seed=options.seed
    ).top_terms


def tweet_classify(spark: SparkSession, options: Options) -> DataFrame:
    """Train, test and save a sentiment model, and label every tweet."""
    return sentiment.train_classifier(
        _read_tweets(spark, options), _load_stop_words(spark, options), options.out
    ).accuracy


def tweet_daily(spark: SparkSession, options: Options) -> DataFrame:
    """Add newly arrived tweets to the daily term counts."""
    daily.count_daily_terms(
        _read_input_stream(spark, options, "tweets"),
        _load_stop_words(spark, options),
        options.out,
    )
    return daily.daily_term_counts_table(spark, options.out).read()


def car_profile(spark: SparkSession, options: Options) -> DataFrame:
    """Write the statistics, histograms, correlations and crosstabs of a car table."""
    if options.csv:
        # Profiling scans its input many times, so materialise it to parse the CSV files only once.
        cars = write_report(
            read_car_csv(spark, options.csv), scratch_folder(spark, "cars")
        )
    else:
        cars = _table(spark, options, "cars")
    return run_profile(cars, options.out)["statistics"]


def shop_reports(spark: SparkSession, options: Options) -> DataFrame:
    """Run a script of SQL reports over the shop's tables."""
    script = options.script.read_text(encoding="utf-8") if options.script else None
    return run_reports(spark, options.data, options.out, script, dict(options.bind))


def shop_changes(spark: SparkSession, options: Options) -> DataFrame:
    """Run a script of inserts, updates, deletes and reports on copies of the shop's tables."""
    script = options.script.read_text(encoding="utf-8") if options.script else None
    results = run_changes(spark, options.data, options.out, script)
    rows = [
        (position, result.action, result.name, result.n_affected)
        for position, result in enumerate(results)
    ]
    return create_small_dataframe(
        spark, rows, "position int, action string, name string, n_affected bigint"
    )


def shop_load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the shop's tables, enforcing referential integrity and quarantining invalid rows."""
    return run_load(spark, options.data, options.out).counts


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run any query from the plans package, and write its result."""
    return write_report(
        options.name(spark, options.data), f"{options.out}/{options.name.__name__}"
    )


def query_name(text: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = text.rpartition(".")
    try:
        return getattr(import_module(f"siftwork.plans.{module_name}"), function_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def period(text: str) -> Period:
    label, first_day, last_day = text.rsplit(":", 2)
    return Period(
        label,
        date.fromisoformat(first_day),
        date.fromisoformat(last_day) if last_day else None,
    )


_OPTIONS = {
    "feed": {"help": "folder in which Parquet files arrive"},
    "dump": {"help": "headerless Latin-1 CSV files"},
    "name": {"type": query_name, "help": "such as shop.summaries.order_totals"},
    "--out": {"required": True, "help": "folder for the job's outputs"},
    "--log": {"help": "also append the progress log to this file"},
    "--data": {
        "default": ".",
        "help": "folder with the input tables as NAME.parquet (default: the current)",
    },
    "--files-per-batch": {"type": int, "metavar": "N"},
    "--html": {
        "metavar": "PATH",
        "help": "read these saved HTML files instead of the table of pages",
    },
    "--table": {
        "help": "the catalog table to load; without it, gdp-etl writes JSON files"
    },
    "--drop-unknown": {
        "action": "store_true",
        "help": "leave unknown countries out of the regional report",
    },
    "--line-end": {
        "choices": _LINE_ENDS,
        "help": "how CSV records end (default: like the first)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an unusable page before writing",
    },
    "--from-pages": {
        "action": "store_true",
        "help": "read review_pages instead of review_blocks",
    },
    "--export": {
        "nargs": 2,
        "action": "append",
        "metavar": ("DEVICE", "CSV"),
        "help": "read exported reviews",
    },
    "--app": {"default": "app", "help": "the app that the exported reviews are about"},
    "--reuse": {
        "action": "append",
        "default": [],
        "metavar": "DEVICE",
        "help": "collect nothing for it",
    },
    "--quota": {
        "type": int,
        "default": DEFAULT_RULES.quota,
        "help": "reviews per feed and period",
    },
    "--period": {
        "type": period,
        "action": "append",
        "metavar": "LABEL:FIRST:[LAST]",
        "help": "ISO dates",
    },
    "--csv": {"help": "read these CSV files instead of the table"},
    "--one-per-line": {
        "action": "store_true",
        "help": "no tweet has a line break, so large files can be split",
    },
    "--stop-words": {
        "metavar": "FILE",
        "help": "one word per line, instead of the lexicon's",
    },
    "--sample-size": {"type": int, "default": terms.SAMPLE_SIZE},
    "--seed": {"type": int, "default": terms.SEED},
    "--script": {"type": Path, "help": "run this script instead of the standing one"},
    "--bind": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
}
_STREAM_OPTIONS = ("feed", "--files-per-batch")
_CSV_OPTIONS = ("--one-per-line", "--line-end")
_QUOTA_OPTIONS = ("--quota", "--period")

JOBS: dict[Callable[[SparkSession, Options], DataFrame], tuple[str, ...]] = {
    gdp_etl: ("--data", "--html", "--table", "--strict", "--drop-unknown"),
    gdp_reports: ("--data", "--html", "--table"),
    gdp_merge: ("--data",),
    gdp_refresh: ("--data", *_STREAM_OPTIONS),
    review_study: (
        "--data",
        "--from-pages",
        "--export",
        "--line-end",
        "--app",
        "--reuse",
        *_QUOTA_OPTIONS,
    ),
    review_collect: (*_STREAM_OPTIONS, *_QUOTA_OPTIONS),
    review_dedup: _STREAM_OPTIONS,
    review_progress: (*_STREAM_OPTIONS, *_QUOTA_OPTIONS),
    review_daily: _STREAM_OPTIONS,
    tweet_ingest: ("dump", *_CSV_OPTIONS),
    tweet_clouds: (
        "--data",
        "--csv",
        *_CSV_OPTIONS,
        "--stop-words",
        "--sample-size",
        "--seed",
    ),
    tweet_classify: ("--data", "--csv", *_CSV_OPTIONS, "--stop-words"),
    tweet_daily: ("--data", "--stop-words", *_STREAM_OPTIONS),
    car_profile: ("--data", "--csv"),
    shop_reports: ("--data", "--script", "--bind"),
    shop_changes: ("--data", "--script"),
    shop_load: ("--data",),
    query: ("name", "--data"),
}


def parse(argv: Sequence[str] | None = None) -> Options:
    """Parse command-line arguments, storing the selected job function as ``job``."""
    parser = argparse.ArgumentParser(prog="siftwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, option_names in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in ("--out", *option_names, "--log"):
            subparser.add_argument(name, **_OPTIONS[name])
    return parser.parse_args(argv)


def sort_by_rank(result: DataFrame) -> DataFrame:
    """Sort by ``position`` within each page and report. Results without that column are returned unchanged."""
    sort_columns = [
        name for name in ("page_id", "report", "position") if name in result.columns
    ]
    return result.orderBy(*sort_columns) if "position" in sort_columns else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its main result."""
    options = parse(argv)
    logger.setLevel(logging.INFO)
    logger.addHandler(logging.StreamHandler())
    if options.log:
        logger.addHandler(logging.FileHandler(options.log, encoding="utf-8"))
    with build_session(f"siftwork {options.job.__name__}") as spark:
        try:
            sort_by_rank(options.job(spark, options)).show(truncate=60)
        except (AnalysisException, OSError, ValueError) as error:
            raise SystemExit(f"siftwork: {error}") from error
