import codecs
import csv
import json
from html import escape
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, raise_error, when

from siftwork.operators import changes
from siftwork.plans.gdp.extract import DEFAULT_LAYOUT
from siftwork.sources.csv_files import append_csv, read_csv
from siftwork.sources.html_tables import extract_table_by_caption
from siftwork.sources.json_files import read_json_arrays, write_json_arrays
from siftwork.sources.outputs import write_report
from siftwork.sources.sql_scripts import parse_named_statements, run_script
from siftwork.sources.storage import checkpoint, scratch_folder, shared_folder
from siftwork.sources.stored_table import VersionedTable
from siftwork.sources.tables import create_small_dataframe
from tests import brute_force
from tests.awkward_rows import FREE_TEXTS, gdp_table
from tests.support import assert_rows

SCHEMA = "id bigint, text string"


def test_append_csv_preserves_free_text(spark, tmp_path):
    rows = list(enumerate(FREE_TEXTS))
    for batch in (rows[:9], rows[9:]):
        append_csv(create_small_dataframe(spark, batch, SCHEMA), str(tmp_path))
    assert all(
        file.read_bytes().startswith(codecs.BOM_UTF8 + b"id,text\n")
        for file in tmp_path.glob("*.csv")
    )
    assert_rows(
        read_csv(spark, str(tmp_path), SCHEMA),
        [(row_id, text or None) for row_id, text in rows],
    )
    assert read_csv(spark, str(tmp_path)).dtypes == [("id", "int"), ("text", "string")]


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    with open(tmp_path / "a.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("id", "text"), *enumerate(FREE_TEXTS)])
    expected = [(row_id, text or None) for row_id, text in enumerate(FREE_TEXTS)]
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA, line_end="\r\n"), expected)


def test_json_arrays_are_split_into_files_by_size(spark, tmp_path):
    rows = [(row_id, FREE_TEXTS[row_id % len(FREE_TEXTS)]) for row_id in range(25_000)]
    write_json_arrays(
        create_small_dataframe(spark, rows, SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        file_bytes=1_000,
    )
    rows_per_file = [
        len(json.loads(file.read_bytes())) for file in tmp_path.glob("out/part-*")
    ]
    assert len(rows_per_file) > 1 and sum(rows_per_file) == len(rows)
    assert_rows(read_json_arrays(spark, str(tmp_path / "out"), SCHEMA), rows)


def test_read_json_arrays_handles_multiline_records(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps([{"id": 1, "text": "é"}, {"id": 2}], indent=2)
    )
    assert_rows(read_json_arrays(spark, str(tmp_path), SCHEMA), [(1, "é"), (2, None)])


_TEXT = st.text("a1 \n\xa0<&'é", max_size=4).map(escape)
_LEAF = _TEXT | st.sampled_from(
    ["<br>", "<!-- <td> -->", "<script>'</td>'</script>", "&eacute;", "&#8195;", "&x;"]
)
_TAG = st.sampled_from(
    ["b", "sup", "SUP class=r", "a title='x > <td>'", 'span\nid="it\'s"']
)
_CELL = st.recursive(
    _LEAF,
    lambda inner: st.builds(
        lambda tag, children: f"<{tag}>{''.join(children)}</{tag.split()[0]}>",
        _TAG,
        st.lists(inner),
    ),
    max_leaves=6,
)
_ROW = st.lists(st.lists(_CELL, max_size=3).map("".join), min_size=1, max_size=3).map(
    "|".join
)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(_ROW, min_size=3, max_size=8))
def test_cell_texts_agree_with_a_full_html_parser(spark, rows):
    html = gdp_table(*rows)
    page = create_small_dataframe(spark, [(html,)], "html string")
    table = page.select(
        extract_table_by_caption(col("html"), DEFAULT_LAYOUT.is_wanted)
    ).first()[0]
    assert (table.caption, [table.header, *table.records]) == brute_force.gdp_table(
        html
    )


@pytest.fixture
def people(spark, tmp_path):
    people_df = create_small_dataframe(
        spark,
        [(1, "Ada", "UK"), (7, "Bo", None)],
        "id bigint, name string, country string",
    )
    return changes.create_table_as_select(people_df, str(tmp_path / "people"))


def test_update_and_delete_skip_rows_where_predicate_is_null(people):
    changes.insert_values(people, ["country"], [("MX",), ("NO",)], key="id")
    changes.update(
        people,
        {"name": col("country"), "country": col("name")},
        where=col("country") != "NO",
    )
    changes.delete(people, where=col("country") == "NO")
    assert_rows(people.read(), [(1, "UK", "Ada"), (7, "Bo", None), (8, "MX", None)])


def test_surrogate_keys_start_at_one_in_empty_table(spark, people):
    changes.delete(people, where=lit(True))
    names_df = create_small_dataframe(spark, [("a",), ("c",), ("b",)], "name string")
    changes.insert_with_keys(people, names_df, ["name"], key="id", order=[desc("name")])
    assert_rows(people.read(), [(1, "c", None), (2, "b", None), (3, "a", None)])


def test_failed_writes_leave_table_unchanged(people):
    original_rows = people.read().collect()
    failing_expr = when(col("id") == 7, raise_error("made-up failure")).otherwise(
        "changed"
    )
    with pytest.raises(Exception, match="made-up failure"):
        changes.update(people, {"name": failing_expr}, where=lit(True))
    with pytest.raises(Exception, match="made-up failure"):
        changes.insert(people, people.read().withColumn("name", failing_expr))
    with pytest.raises(ValueError, match="town"):
        changes.update(people, {"town": lit("x")}, where=lit(True))
    assert_rows(people.read(), original_rows)
    changes.delete(people, where=col("id") == 7)
    assert_rows(people.read(), [(1, "Ada", "UK")])


def test_upserts_survive_compaction_and_replay(spark, tmp_path):
    def get_max_text_per_id(df):
        return df.groupBy("id").agg(F.max("text").alias("text"))

    table = VersionedTable(
        spark,
        str(tmp_path / "odd [name]"),
        SCHEMA,
        get_max_text_per_id,
        compact_every=3,
    )
    for version in (0, 1, 2, 2, 3, 3):
        table.append(
            create_small_dataframe(
                spark, [(0, str(version)), (version + 1, "new")], SCHEMA
            ).coalesce(1),
            version,
        )
    assert_rows(table.read(), [(0, "3"), *((row_id, "new") for row_id in range(1, 5))])
    assert_rows(table.read(before=2), [(0, "1"), (1, "new"), (2, "new")])
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="already past version 0"):
        table.append(table.read(), version=0)


def test_script_binds_parameters_and_writes_named_columns(spark, people, tmp_path):
    script = "-- report: found\nSELECT NAME AS `Full name` FROM People WHERE name = :name OR name = ';';\n"
    row_counts_df = run_script(
        spark, script, {"people": people.read()}, str(tmp_path), {"name": "Ada"}
    )
    assert_rows(row_counts_df, [("found", 1)])
    assert spark.read.parquet(str(tmp_path / "found")).first().asDict() == {
        "Full name": "Ada"
    }


def test_invalid_script_writes_no_output(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_script(
            spark,
            "-- report: a\nSELECT 1\n-- report: b\nSELECT * FROM absent",
            {},
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
    for script in ("SELECT 1", "-- report: a\nSELECT 1\n-- report: a\nSELECT 2"):
        with pytest.raises(ValueError, match="each name once"):
            parse_named_statements(script)


def test_write_report_backs_up_existing_output(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("not a report")
    assert_rows(write_report(spark.range(2), str(tmp_path / "out")), [(0,), (1,)])
    assert [file.read_text() for file in tmp_path.glob("_replaced/*/out/*")] == [
        "not a report"
    ]


def test_scratch_and_checkpoint_dirs_use_shared_storage(spark):
    shared_dir = shared_folder(spark)
    assert scratch_folder(spark, "a").startswith(shared_dir) and scratch_folder(
        spark, "a"
    ) != scratch_folder(spark, "a")
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
