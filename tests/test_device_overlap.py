"""Tests that distinct device counts are exact for any cardinality and any device name. All reviews are synthetic."""

import pytest

from siftwork.plans.reviews.equivalent_sql import DEVICE_OVERLAP
from siftwork.plans.reviews.queries import device_overlap
from tests.awkward_rows import REVIEW_DATE_TEXT
from tests.support import assert_matches_sql, assert_rows, write_tables


def write_blocks(data_dir, rows):
    """Write (app, device, date, content) rows to the ``review_blocks`` table with a constant ``seq``."""
    blocks = [
        (1, app_id, device, date_text, None, content)
        for app_id, device, date_text, content in rows
    ]
    return write_tables(data_dir, {"review_blocks": blocks})


@pytest.mark.parametrize("n_devices", [1, 3, 33, 63, 64, 200])
def test_overlap_matches_sql_for_any_number_of_devices(spark, tmp_path, n_devices):
    edge_case_names = [
        "",
        "phone",
        "Phone",
        "phone ",
        "phone\r\n",
        "phone\0",
        "a\\n'b",
        "태블릿😀",
    ]
    devices = [*edge_case_names, *map(str, range(n_devices))][:n_devices]
    rows = [
        ("a", device, REVIEW_DATE_TEXT, content)
        for device in devices
        for content in ("on all", "on all", device)
    ]
    data_dir = write_blocks(tmp_path, rows)
    assert_matches_sql(device_overlap(spark, data_dir), data_dir, DEVICE_OVERLAP)


def test_null_device_is_not_counted(spark, tmp_path):
    rows = [
        ("a", "phone", REVIEW_DATE_TEXT, "x"),
        ("a", None, REVIEW_DATE_TEXT, "x"),
        ("a", "watch", REVIEW_DATE_TEXT, None),
        ("a", "watch", "never", "x"),
        ("b", None, REVIEW_DATE_TEXT, "x"),
        (None, "phone", REVIEW_DATE_TEXT, ""),
        (None, "tablet", REVIEW_DATE_TEXT, ""),
    ]
    expected = [("a", 2, 1, 1, 0), ("b", 1, 0, 1, 0), (None, 2, 2, 1, 1)]
    assert_rows(device_overlap(spark, write_blocks(tmp_path, rows)), expected)


def test_overlap_when_all_devices_are_null(spark, tmp_path):
    assert_rows(
        device_overlap(
            spark, write_blocks(tmp_path, [("a", None, REVIEW_DATE_TEXT, "x")] * 2)
        ),
        [("a", 2, 0, 1, 0)],
    )
