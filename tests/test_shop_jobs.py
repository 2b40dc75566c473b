import logging

import pytest

from siftwork.operators.change_scripts import run_change_script
from siftwork.plans.shop.integrity import run_load
from siftwork.plans.shop.tables import TABLE_NAMES
from siftwork.sources.stored_table import VersionedTable
from siftwork.sources.tables import create_small_dataframe, read_table
from tests.support import assert_rows

SCHEMA = "id int, amount int"
INCREMENT_STATEMENT_TOML = """
[[statement]]
update = "accounts"
set = { amount = "amount + 1" }
where = "EXISTS (SELECT 1 FROM accounts richer WHERE richer.amount > accounts.amount)"
"""


@pytest.fixture
def run(spark, tmp_path):
    sources = {
        "accounts": create_small_dataframe(spark, [(1, 10), (2, 20), (3, None)], SCHEMA)
    }
    return lambda script: run_change_script(spark, script, sources, str(tmp_path))


def test_statements_apply_sequentially_and_rerun_is_idempotent(run, caplog):
    for _ in range(2):
        with caplog.at_level(logging.INFO, "siftwork"):
            first_result, second_result = run(INCREMENT_STATEMENT_TOML * 2)
        assert first_result.n_affected == second_result.n_affected == 1
        assert_rows(first_result.rows, [(1, 11), (2, 20), (3, None)])
        assert_rows(second_result.rows, [(1, 12), (2, 20), (3, None)])
    assert (
        "Statement 2 started: update accounts" in caplog.text
        and "Statement 2 ended" in caplog.text
    )


def test_failed_statement_is_not_committed_and_aborts_script(spark, run, tmp_path):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run(
            INCREMENT_STATEMENT_TOML
            + '[[statement]]\ndelete = "accounts"\nwhere = "1 / (id - 2) < 0"\n'
            + INCREMENT_STATEMENT_TOML
        )
    assert_rows(
        VersionedTable(spark, f"{tmp_path}/tables/accounts", SCHEMA).read(),
        [(1, 11), (2, 20), (3, None)],
    )


@pytest.mark.parametrize(
    "parts",
    ['delete = "accounts"\nwehre = "id = 1"', 'update = "accounts"', 'delete = "../x"'],
)
def test_malformed_script_is_rejected_before_execution(run, tmp_path, parts):
    with pytest.raises(ValueError, match="no valid statement"):
        run(f"{INCREMENT_STATEMENT_TOML}[[statement]]\n{parts}")
    assert not list(tmp_path.iterdir())


def test_loaded_and_quarantined_rows_reconcile_with_source_and_reload_is_clean(
    spark, awkward_dir, tmp_path
):
    results = run_load(spark, awkward_dir, str(tmp_path))
    expected_counts = []
    for table_name in TABLE_NAMES:
        loaded_df = read_table(spark, f"{tmp_path}/loaded", table_name)
        quarantined_df = results.set_aside.get(table_name, loaded_df.limit(0)).drop(
            "reason"
        )
        assert_rows(
            loaded_df.union(quarantined_df),
            read_table(spark, awkward_dir, table_name).collect(),
        )
        expected_counts.append((table_name, loaded_df.count(), quarantined_df.count()))
    assert_rows(results.counts, expected_counts)
    assert any(n_quarantined for *_, n_quarantined in expected_counts)
    assert_rows(
        run_load(spark, f"{tmp_path}/loaded", f"{tmp_path}/again").counts,
        [(*row[:2], 0) for row in expected_counts],
    )
