"""Test that Python worker memory usage during parsing does not grow with the number of pages per task.

The pages and their figures are synthetic test data.
"""

import sys
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from siftwork.plans.gdp import etl, extract
from siftwork.sources.tables import SCHEMAS, create_small_dataframe, read_table
from tests.awkward_rows import HEADER, gdp_table
from tests.support import assert_rows, write_tables

N_PAGES, N_RECORDS = 1_000, 50
ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def pages(spark, tmp_path):
    """Return 12 MB of pages as a single partition in a new Spark session."""
    html = f"<p>{'x' * 10_000}</p>" + gdp_table(
        HEADER, *(f"Land {n}|{n},000" for n in range(1, N_RECORDS + 1))
    )
    rows = [
        (page_id, "u", datetime(2026, 1, 1), 200, html) for page_id in range(N_PAGES)
    ]
    return read_table(
        spark.newSession(), write_tables(tmp_path, {"gdp_pages": rows}), "gdp_pages"
    )


@pytest.fixture
def watchful_layout():
    """Return a default layout that fails the task if allocated memory blocks grow by more than the total record count."""
    baseline, max_new_blocks = {}, N_PAGES * N_RECORDS

    class MemoryCheckingLayout(extract.TableLayout):
        def is_wanted(self, caption):
            pa.array(
                []
            )  # The first call imports pandas; keep those allocations out of the measured growth.
            allocated_blocks = sys.getallocatedblocks()
            if (
                allocated_blocks - baseline.setdefault("first", allocated_blocks)
                > max_new_blocks
            ):
                raise MemoryError("Parsed tables pile up in the worker")
            return super().is_wanted(caption)

    return MemoryCheckingLayout()


def test_validation_releases_parsed_tables(pages, watchful_layout):
    report = extract.page_report(extract.parse_pages(pages, watchful_layout))
    assert_rows(
        report.select("page_id", "status", "n_records"),
        [(n, "ok", N_RECORDS) for n in range(N_PAGES)],
    )


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_parse_pages_limits_arrow_batch_size(pages, own_limit):
    if own_limit:
        pages.sparkSession.conf.set(ARROW_MAX_BATCH_BYTES_KEY, own_limit)
    extract.parse_pages(pages)
    batch_sizes = pages.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size bigint",
    )
    assert batch_sizes.agg(F.max("size")).first()[0] < 1.1 * (own_limit or 4 << 20)


def test_json_job_releases_parsed_tables(pages, watchful_layout, tmp_path):
    regions = create_small_dataframe(
        pages.sparkSession, [("Land 1", "Land", "North")], SCHEMAS["country_regions"]
    )
    economies = etl.run_json_etl(
        pages, regions, str(tmp_path / "out"), watchful_layout
    ).economies
    expected = [
        (N_RECORDS - n, f"Land {n}", "North", float(n), N_PAGES)
        for n in range(1, N_RECORDS + 1)
    ]
    assert_rows(
        economies.groupBy("position", "country", "region", "gdp_usd_billion").count(),
        expected,
    )


def test_source_estimates_releases_parsed_tables(pages, watchful_layout):
    estimates = extract.source_estimates(
        extract.parse_pages(pages, watchful_layout), {"imf": "IMF"}
    )
    expected = [(n, f"Land {n}", n * 1000.0, N_PAGES) for n in range(1, N_RECORDS + 1)]
    assert_rows(
        estimates.groupBy("row_no", "country", "imf").agg(count_distinct("page_id")),
        expected,
    )
