"""Test that queries produce physical plans that scale to a large cluster."""

import re
from importlib.resources import files
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id, split

from siftwork.operators import changes, joins, lexicon
from siftwork.plans.gdp import extract, reports
from siftwork.plans.reviews import collection, fields, nouns
from siftwork.plans.reviews.queries import device_overlap
from siftwork.plans.shop import (
    equivalent_sql,
    matching,
    selections,
    sql_reports,
    summaries,
)
from siftwork.plans.tweets import terms
from siftwork.sources.sql_scripts import parse_named_statements
from siftwork.sources.tables import read_table, repartition_small_input
from tests.support import assert_matches_sql, assert_rows, get_query_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 500,
        },
    ):
        yield


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: read_table(spark, sample_dir, name)


def get_final_plan(df):
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]


def test_pages_are_parsed_once(table):
    economies = extract.economies(
        extract.extract_gdp_figures(table("gdp_pages")), table("country_regions")
    )
    admitted_reviews = collection.admit_reviews(
        fields.parse_page_reviews(table("review_pages")), fields.PAGE_ARRIVAL_COLUMNS
    )
    for result in (reports.region_top_five(economies), admitted_reviews):
        assert get_query_plan(result).count("EvalPython") == 1
    assert get_query_plan(economies).count("sort_array") == 1


def test_texts_are_tokenized_once_without_shuffle(table):
    tweets = terms.with_terms(
        table("tweets"), table("lexicon").filter("tag = 'STOP_EN'")
    )
    plan = get_query_plan(tweets.select(explode("terms")))
    assert plan.count("regexp_replace") == 1 and not re.search("Exchange|Python", plan)
    plan = get_query_plan(
        nouns.with_terms(table("review_blocks"), table("lexicon")).select(
            explode("terms")
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture each DataFrame's query plan before checkpointing truncates its lineage."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    return plans


def test_skewed_feeds_are_reduced_before_each_shuffle(table):
    plan = get_query_plan(
        collection.admit_reviews(
            fields.parse_page_reviews(table("review_pages")),
            fields.PAGE_ARRIVAL_COLUMNS,
        )
    )
    shuffle_inputs = re.findall(r"Exchange.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert (
        "WindowGroupLimit" in shuffle_inputs[0]
        and "partial_min_by" in shuffle_inputs[1]
    )


def test_text_is_shuffled_only_for_admitted_reviews(table, checkpointed):
    plan = get_query_plan(
        collection.admit_reviews(fields.parse_block_reviews(table("review_blocks")))
    )
    limit_node, agg_node = re.findall(r"Exchange.*\n(.*)", checkpointed[0])
    assert (
        "WindowGroupLimit" in limit_node
        and "partial_min(seq" in agg_node
        and "content#" not in agg_node
    )
    assert (
        "Exchange hash" not in plan.partition("BroadcastHashJoin")[2]
        and "LeftSemi" in plan
    )


def test_device_overlap_preaggregates_and_shuffles_reviews_once_without_sort(
    spark, sample_dir
):
    plan = get_query_plan(device_overlap(spark, sample_dir))
    (agg_node,) = re.findall(r"Exchange.*content_key.*\n(.*)", plan)
    assert "partial_count" in agg_node and not re.search(
        "Sort|ObjectHashAggregate", plan
    )


def test_terms_are_shuffled_only_for_sampled_tweets(table, checkpointed):
    plan = get_query_plan(
        terms.sample_occurrences(
            table("tweets"), table("lexicon").filter("tag = 'STOP_EN'"), 50
        )
    )
    (agg_node,) = re.findall(r"Exchange.*\n(.*)", checkpointed[0])
    assert "partial_count" in agg_node and not re.search(r"\b(terms|text)#", agg_node)
    assert "Exchange hash" not in plan.partition("LeftSemi")[2] and "LeftSemi" in plan


def test_subquery_predicates_are_pushed_down(spark, sample_dir):
    assert re.search(
        r"PushedFilters: .*EqualTo\(quantity,10\)",
        get_query_plan(matching.products_any_line(spark, sample_dir)),
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(price,10",
        get_query_plan(matching.suppliers_with_offers(spark, sample_dir)),
    )


def largest_share(rows):
    partition_sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def fixed_partitions(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 30, "spark.sql.adaptive.enabled": False}
    ):
        yield


def test_customer_orders_report_handles_skewed_customer_key(spark, fixed_partitions):
    orders = spark.range(30_000).selectExpr(
        "id order_id", "if(id % 3 = 0, 7, id % 900) customer_id", "NULL order_date"
    )
    orders.createOrReplaceTempView("shop_orders")
    spark.range(900).selectExpr(
        "id customer_id", "'name' customer_name"
    ).createOrReplaceTempView("shop_customers")
    script = files("siftwork.plans.shop").joinpath("reports.sql").read_text()
    report = spark.sql(parse_named_statements(script)["customer_orders"])
    assert report.count() == 30_000 and largest_share(report) < 0.1


def test_large_lexicon_joins_handle_skewed_terms(spark, fixed_partitions, monkeypatch):
    joined_dfs = []
    monkeypatch.setattr(
        lexicon,
        "with_parent",
        lambda *args: joined_dfs.append(joins.with_parent(*args)) or joined_dfs[-1],
    )
    text_df = spark.range(3_000).selectExpr("concat('the w', id, ' x', id) AS text")
    lexicon_df = spark.range(50).selectExpr(
        "if(id = 0, 'the', concat('w', id)) AS form", "true AS is_wanted"
    )
    lexicon.remove_stop_words(
        text_df, split("text", " "), lexicon_df, "kept", inline_limit=1
    )
    lexicon.with_longest_matches(
        text_df, col("text"), lexicon_df, "found", inline_limit=1
    )
    assert len(joined_dfs) == 5 and max(map(largest_share, joined_dfs)) < 0.1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "GreaterThanOrEqual(order_date,1996-07-01)" in get_query_plan(
        selections.orders_in_month(spark, sample_dir)
    )
    assert "EqualTo(customer_name,Alder Pantry)" in get_query_plan(
        sql_reports.look_up_customers(spark, sample_dir)
    )
    assert "ReadSchema: struct<customer_id:bigint>\n" in get_query_plan(
        matching.customers_without_orders(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        matching.customer_membership,
        matching.products_all_lines,
        selections.products_above_average,
    ],
)
def test_subqueries_avoid_nested_loop_cartesian_and_broadcast_joins(
    spark, sample_dir, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Broadcast", get_query_plan(query(spark, sample_dir))
    )


def test_grand_total_reuses_order_totals(spark, sample_dir):
    assert (
        get_final_plan(summaries.order_totals(spark, sample_dir)).count("FileScan") == 2
    )


@pytest.mark.parametrize("keep_orphans", [False, True])
def test_outer_joins_distribute_duplicate_rows_with_skewed_or_null_keys(
    spark, keep_orphans
):
    parents = spark.range(3_000).select(
        col("id").alias("key"), lit("known").alias("name")
    )
    children = spark.range(0, 60_000, 1, 64).selectExpr(
        "decode(id % 3, 0, 7, 1, NULL, id % 4000 + 5) AS key"
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": 50, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = joins.outer_join_children(parents, children, "key", keep_orphans)
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 5_000
        )
        assert_rows(
            joined_df,
            parents.join(children, "key", "full" if keep_orphans else "left").collect(),
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (matching.customer_order_reconcile, equivalent_sql.CUSTOMER_ORDER_RECONCILE),
        (matching.city_neighbours, equivalent_sql.CITY_NEIGHBOURS),
        (summaries.order_totals, equivalent_sql.ORDER_TOTALS),
    ],
    ids=["reconcile", "neighbours", "totals"],
)
def test_salted_joins_match_equivalent_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_inputs_with_many_files_are_not_repartitioned(spark, table, tmp_path):
    table("tweets").repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/tweets.parquet"
    )
    assert "Exchange" not in get_query_plan(
        repartition_small_input(read_table(spark, str(tmp_path), "tweets"))
    )


def test_delete_with_exists_uses_anti_join(table):
    table("shop_orders").createOrReplaceTempView("shop_orders")
    mock_table = Mock(read=lambda: table("shop_order_details"))
    changes.delete(
        mock_table,
        expr("EXISTS (SELECT 1 FROM shop_orders WHERE order_id = lines.order_id)"),
        "lines",
    )
    assert "LeftAnti" in get_query_plan(*mock_table.replace.call_args.args)
