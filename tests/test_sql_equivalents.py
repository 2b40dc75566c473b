"""Check each query that has a SQL equivalent against DuckDB on realistic, edge-case and empty tables."""

import pytest

from siftwork.plans.cars import equivalent_sql as car_sql
from siftwork.plans.cars import queries as cars
from siftwork.plans.documents import equivalent_sql as document_sql
from siftwork.plans.documents import queries as documents
from siftwork.plans.reviews import equivalent_sql as review_sql
from siftwork.plans.reviews import queries as reviews
from siftwork.plans.shop import equivalent_sql as shop_sql
from siftwork.plans.shop import (
    integrity,
    maintenance,
    matching,
    selections,
    sql_reports,
    summaries,
)
from siftwork.plans.tweets import equivalent_sql as tweet_sql
from siftwork.plans.tweets import queries as tweets
from tests.support import assert_matches_sql

EQUIVALENTS = {
    reviews.merge_csv: review_sql.MERGED_REVIEWS,
    reviews.distinctive_terms: review_sql.DISTINCTIVE_TERMS,
    reviews.frequency_clouds: review_sql.FREQUENCY_CLOUDS,
    reviews.parse_fields: review_sql.VALIDATED_FIELDS,
    reviews.quota_admit: review_sql.ADMITTED_REVIEWS,
    reviews.nouns: review_sql.NOUNS,
    reviews.period_summary: review_sql.PERIOD_SUMMARY,
    reviews.noun_counts: review_sql.NOUN_COUNTS,
    reviews.app_terms: review_sql.APP_TERMS,
    reviews.compound_candidates: review_sql.COMPOUND_CANDIDATES,
    reviews.device_overlap: review_sql.DEVICE_OVERLAP,
    tweets.label_counts: tweet_sql.LABEL_COUNTS,
    tweets.clean_tokens: tweet_sql.CLEAN_TOKENS,
    tweets.top_terms: tweet_sql.TOP_TERMS,
    tweets.collocations: tweet_sql.COLLOCATIONS,
    tweets.distinctive_terms: tweet_sql.DISTINCTIVE_TERMS,
    documents.word_count: document_sql.WORD_COUNTS,
    documents.language_clouds: document_sql.CLOUD_WEIGHTS,
    cars.profile_report: car_sql.SUMMARY_STATISTICS,
    cars.column_info: car_sql.COLUMN_INFO,
    cars.head_tail: car_sql.HEAD_AND_TAIL,
    cars.histograms: car_sql.HISTOGRAMS,
    cars.scatter_points: car_sql.SCATTER_POINTS,
    cars.correlations: car_sql.CORRELATIONS,
    cars.gear_crosstab: car_sql.GEAR_COUNTS,
    selections.customer_filters: shop_sql.CUSTOMER_FILTERS,
    selections.customer_patterns: shop_sql.CUSTOMER_PATTERNS,
    selections.product_ranges: shop_sql.PRODUCT_RANGES,
    selections.orders_in_month: shop_sql.ORDERS_IN_MONTH,
    selections.mailing_addresses: shop_sql.MAILING_ADDRESSES,
    selections.price_bands: shop_sql.PRICE_BANDS,
    selections.products_above_average: shop_sql.PRODUCTS_ABOVE_AVERAGE,
    selections.contact_directory: shop_sql.CONTACT_DIRECTORY,
    selections.partner_places: shop_sql.PARTNER_PLACES,
    selections.partner_countries: shop_sql.PARTNER_COUNTRIES,
    selections.products_by_price: shop_sql.PRODUCTS_BY_PRICE,
    selections.customers_sorted: shop_sql.CUSTOMERS_SORTED,
    matching.orders_with_customers: shop_sql.ORDERS_WITH_CUSTOMERS,
    matching.supplier_catalog: shop_sql.SUPPLIER_CATALOG,
    matching.customer_order_reconcile: shop_sql.CUSTOMER_ORDER_RECONCILE,
    matching.city_neighbours: shop_sql.CITY_NEIGHBOURS,
    matching.customers_without_orders: shop_sql.CUSTOMERS_WITHOUT_ORDERS,
    matching.customer_membership: shop_sql.CUSTOMER_MEMBERSHIP,
    matching.suppliers_with_offers: shop_sql.SUPPLIERS_WITH_OFFERS,
    matching.products_any_line: shop_sql.PRODUCTS_ANY_LINE,
    matching.products_all_lines: shop_sql.PRODUCTS_ALL_LINES,
    summaries.product_summary: shop_sql.PRODUCT_SUMMARY,
    summaries.category_prices: shop_sql.CATEGORY_PRICES,
    summaries.product_sales: shop_sql.PRODUCT_SALES,
    summaries.order_totals: shop_sql.ORDER_TOTALS,
    summaries.sales_summary: shop_sql.SALES_SUMMARY,
    summaries.employee_orders: shop_sql.EMPLOYEE_ORDERS,
    summaries.lines_per_supplier: shop_sql.LINES_PER_SUPPLIER,
    summaries.customers_per_country: shop_sql.CUSTOMERS_PER_COUNTRY,
    summaries.frequent_buyers: shop_sql.FREQUENT_BUYERS,
    summaries.country_best_buyers: shop_sql.COUNTRY_BEST_BUYERS,
    sql_reports.run_reports: shop_sql.REPORT_SIZES,
    sql_reports.look_up_customers: shop_sql.CUSTOMERS_BY_NAME,
    maintenance.backup_and_import: shop_sql.BACKUP_AND_IMPORT,
    maintenance.archive_lines: shop_sql.ARCHIVING_TOTALS,
    integrity.broken_references: shop_sql.BROKEN_REFERENCES,
}


@pytest.mark.parametrize(
    "query",
    EQUIVALENTS,
    ids=lambda query: f"{query.__module__.split('.')[2]}.{query.__name__}",
)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EQUIVALENTS[query])
