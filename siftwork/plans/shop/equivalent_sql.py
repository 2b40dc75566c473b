"""Reference DuckDB SQL for the shop queries. The tests compare each query's output with its SQL equivalent."""

_PRODUCTS = "(SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM shop_products)"


def _union_by_rule(columns: str, table: str, rules: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{rule}' AS rule, {columns} FROM {table} WHERE {predicate}"
        for rule, predicate in rules.items()
    )


def _ascii_lower(column: str) -> str:
    return f"translate({column}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_NAME = _ascii_lower("customer_name")

CUSTOMER_FILTERS = _union_by_rule(
    "customer_id",
    "shop_customers",
    {
        "mexico": "country = 'Mexico'",
        "rio": "country = 'Brazil' AND city = 'Rio de Janeiro'",
        "germany_or_spain": "country = 'Germany' OR country = 'Spain'",
        "any_of_three": f"city = 'Berlin' OR {_NAME} LIKE 'g%' OR country = 'Norway'",
        "grouped": f"country = 'Spain' AND ({_NAME} LIKE 'g%' OR {_NAME} LIKE 'r%')",
        "ungrouped": f"country = 'Spain' AND {_NAME} LIKE 'g%' OR {_NAME} LIKE 'r%'",
        "not_spain": "NOT country = 'Spain'",
        "in_list": "country IN ('Germany', 'France', 'UK')",
        "not_in_list": "country NOT IN ('Germany', 'France', 'UK')",
        "other_city": "city NOT IN ('Paris', 'London')",
    },
)

CUSTOMER_PATTERNS = _union_by_rule(
    "customer_id",
    "shop_customers",
    {
        "a%": f"{_NAME} LIKE 'a%'",
        "ä%": f"{_NAME} LIKE 'ä%'",
        "La%": f"{_NAME} LIKE 'la%'",
        "%a": f"{_NAME} LIKE '%a'",
        "b%s": f"{_NAME} LIKE 'b%s'",
        "%or%": f"{_NAME} LIKE '%or%'",
        "a__%": f"{_NAME} LIKE 'a__%'",
        "_r%": f"{_NAME} LIKE '_r%'",
        "not A%": f"{_NAME} NOT LIKE 'a%'",
        "%on%": f"{_ascii_lower('city')} LIKE '%on%'",
        "l_nd__": f"{_ascii_lower('city')} LIKE 'l_nd__'",
        "Spain": f"{_ascii_lower('country')} = 'spain'",
        "[bspBSP]*": "left(customer_name, 1) IN ('b', 's', 'p', 'B', 'S', 'P')",
        "[a-fA-F]*": f"left({_NAME}, 1) BETWEEN 'a' AND 'f'",
        "[a-f]*": "left(customer_name, 1) BETWEEN 'a' AND 'f'",
    },
)

PRODUCT_RANGES = _union_by_rule(
    "product_id, product_name, price",
    _PRODUCTS,
    {
        "price_in": "price BETWEEN 10 AND 20",
        "price_out": "price NOT BETWEEN 10 AND 20",
        "price_out_category": "price NOT BETWEEN 10 AND 20 AND category_id IN (1, 2, 3)",
        "name_in": "product_name BETWEEN 'Geitost' AND 'Louisiana Hot Spiced Okra'",
        "name_out": "product_name NOT BETWEEN 'Geitost' AND 'Louisiana Hot Spiced Okra'",
    },
)

_IN_JULY = "order_date BETWEEN DATE '1996-07-01' AND DATE '1996-07-31'"

ORDERS_IN_MONTH = f"SELECT * FROM shop_orders WHERE {_IN_JULY}"

MAILING_ADDRESSES = """
SELECT customer_id AS id, customer_name AS customer,
       concat(address, ', ', postal_code, ', ', city, ', ', country) AS mailing_address,
       coalesce(contact_name, customer_name) AS addressee,
       (address || postal_code || city || country) IS NULL AS has_gaps
FROM shop_customers
"""

PRICE_BANDS = f"""
SELECT product_id, product_name, price,
       CASE WHEN price < 20 THEN 'Low Cost' WHEN price <= 50 THEN 'Medium Cost' ELSE 'High Cost' END
           AS price_category
FROM {_PRODUCTS}
"""

PRODUCTS_ABOVE_AVERAGE = f"""
SELECT product_id, product_name, price, avg(price) OVER () AS average_price
FROM {_PRODUCTS} QUALIFY price > average_price
"""

CONTACT_DIRECTORY = """
SELECT 'Customer' AS partner_type, contact_name, city, country FROM shop_customers
UNION SELECT 'Supplier', contact_name, city, country FROM shop_suppliers
"""

PARTNER_PLACES = """
SELECT * FROM (SELECT city, country FROM shop_customers UNION ALL SELECT city, country FROM shop_suppliers)
WHERE country = 'Germany'
"""

PARTNER_COUNTRIES = """
SELECT country, row_number() OVER (ORDER BY country NULLS FIRST) - 1 AS position
FROM (SELECT country FROM shop_customers UNION SELECT country FROM shop_suppliers)
"""

PRODUCTS_BY_PRICE = f"""
SELECT product_id, product_name, price,
       row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) - 1 AS position
FROM {_PRODUCTS}
"""

CUSTOMERS_SORTED = """
SELECT customer_id, country, customer_name,
       row_number() OVER (ORDER BY country NULLS FIRST, customer_name DESC NULLS LAST, customer_id) - 1
           AS position
FROM shop_customers
"""

ORDERS_WITH_CUSTOMERS = """
SELECT order_id, customer_id, customer_name, order_date
FROM shop_orders JOIN shop_customers USING (customer_id)
"""

SUPPLIER_CATALOG = """
SELECT supplier_id, supplier_name, product_id, product_name
FROM shop_suppliers LEFT JOIN shop_products USING (supplier_id)
"""

CUSTOMER_ORDER_RECONCILE = """
SELECT coalesce(o.customer_id, c.customer_id) AS customer_id, order_id, customer_name,
       CASE WHEN order_id IS NULL THEN 'customer_only' WHEN c.customer_id IS NULL THEN 'order_only'
            ELSE 'matched' END AS match_status
FROM shop_customers c FULL JOIN shop_orders o ON c.customer_id = o.customer_id
"""

CITY_NEIGHBOURS = """
WITH chosen AS (
    SELECT a.customer_id, a.customer_name, a.city, count(*) AS n_neighbours,
           CASE WHEN min(b.customer_id) < a.customer_id THEN min(b.customer_id) ELSE max(b.customer_id) END
               AS neighbour_id
    FROM shop_customers a JOIN shop_customers b ON a.city = b.city AND a.customer_id <> b.customer_id
    GROUP BY a.customer_id, a.customer_name, a.city
)
SELECT chosen.*, n.customer_name AS neighbour_name
FROM chosen JOIN shop_customers n ON n.customer_id = neighbour_id
"""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT customer_id, customer_name, country
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) WHERE order_id IS NULL
"""

CUSTOMER_MEMBERSHIP = " UNION ALL ".join(
    f"""SELECT '{name}' AS list_name, customer_id, '{verdict}' AS verdict FROM shop_customers
        WHERE customer_id {operator} (SELECT customer_id FROM shop_orders WHERE {predicate})"""
    for name, predicate in (("all", "true"), ("july_1996", _IN_JULY))
    for verdict, operator in (("in", "IN"), ("not_in", "NOT IN"))
)

SUPPLIERS_WITH_OFFERS = _union_by_rule(
    "supplier_id, supplier_name",
    "shop_suppliers s",
    {
        rule: f"EXISTS (FROM {_PRODUCTS} p WHERE p.supplier_id = s.supplier_id AND price {comparison})"
        for rule, comparison in (("below_10", "< 10"), ("exactly_22", "= 22"))
    },
)

PRODUCTS_ANY_LINE = _union_by_rule(
    "product_id, product_name",
    "shop_products",
    {
        rule: f"product_id = ANY (SELECT product_id FROM shop_order_details WHERE quantity {comparison})"
        for rule, comparison in (
            ("exactly_10", "= 10"),
            ("over_99", "> 99"),
            ("over_1000", "> 1000"),
        )
    },
)

PRODUCTS_ALL_LINES = _union_by_rule(
    "product_id, product_name",
    "shop_products",
    {
        rule: f"""product_id = ALL (
            SELECT product_id FROM shop_order_details WHERE quantity {comparison} AND product_id IS NOT NULL)"""
        for rule, comparison in (
            ("not_10", "<> 10"),
            ("exactly_10", "= 10"),
            ("over_1000", "> 1000"),
            ("negative", "< 0"),
        )
    },
)

_PRICE_RANGE = (
    "min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price"
)

PRODUCT_SUMMARY = f"""
SELECT count(*) AS n_products, count(product_name) AS n_named, count(*) FILTER (price > 20) AS n_over_20,
       count(DISTINCT price) AS n_prices, {_PRICE_RANGE}
FROM {_PRODUCTS}
"""

CATEGORY_PRICES = f"SELECT category_id, count(*) AS n_products, {_PRICE_RANGE} FROM {_PRODUCTS} GROUP BY ALL"

PRODUCT_SALES = f"""
SELECT p.product_id, product_name, count(d.product_id) AS n_lines, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price) AS revenue
FROM shop_order_details d RIGHT JOIN {_PRODUCTS} p ON d.product_id = p.product_id GROUP BY ALL
"""

ORDER_TOTALS = f"""
SELECT CASE WHEN grouping(order_id) = 1 THEN 'shop' ELSE 'order' END AS scope, order_id, count(*) AS n_lines,
       sum(quantity)::BIGINT AS total_quantity, sum(quantity * price) AS revenue
FROM shop_order_details LEFT JOIN {_PRODUCTS} USING (product_id) GROUP BY ROLLUP (order_id)
"""

SALES_SUMMARY = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(quantity)::BIGINT AS total_quantity, (sum(quantity) FILTER (quantity >= 100))::BIGINT AS bulk_quantity,
       avg(quantity) AS avg_quantity
FROM shop_order_details LEFT JOIN shop_orders USING (order_id)
"""

EMPLOYEE_ORDERS = """
SELECT employee_id, count(*) AS n_orders FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE employee_id IS NOT NULL AND country IN ('Germany', 'UK') GROUP BY employee_id HAVING count(*) > 10
"""

LINES_PER_SUPPLIER = """
SELECT supplier_name, count(*) AS n_lines
FROM shop_order_details
LEFT JOIN shop_products USING (product_id) LEFT JOIN shop_suppliers USING (supplier_id)
GROUP BY ALL
"""

CUSTOMERS_PER_COUNTRY = """
SELECT country, count(*) AS n_customers,
       (row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST) - 1)::INT AS position
FROM shop_customers GROUP BY country HAVING count(*) > 5
"""

FREQUENT_BUYERS = """
SELECT customer_name, count(*) AS n_orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(*) > 10
"""

COUNTRY_BEST_BUYERS = f"""
WITH buyers AS (
    SELECT country, sum(quantity * price) AS spend
    FROM shop_order_details JOIN {_PRODUCTS} USING (product_id) JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE quantity * price IS NOT NULL AND country IS NOT NULL GROUP BY country, customer_id
)
SELECT country, count(*) AS n_buyers, list_avg(list(spend ORDER BY spend DESC)[:5]) AS top_five_avg_spend
FROM buyers GROUP BY country
"""

CUSTOMERS_BY_NAME = """
SELECT * FROM shop_customers WHERE customer_name IN ('Alder Pantry', 'O''Varn & Sons', 'x'' OR ''1''=''1')
"""

REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS n_rows FROM ({query})"
    for report, query in {
        "customers": "FROM shop_customers",
        "mexico": "FROM shop_customers WHERE country = 'Mexico'",
        "countries": "SELECT DISTINCT country FROM shop_customers",
        "partner_countries": PARTNER_COUNTRIES,
        "large_countries": CUSTOMERS_PER_COUNTRY,
        "mid_price": "FROM shop_products WHERE price BETWEEN 10 AND 20",
        "categories": CATEGORY_PRICES,
        "customer_orders": ORDERS_WITH_CUSTOMERS,
        "idle_customers": CUSTOMERS_WITHOUT_ORDERS,
        "order_quantities": "SELECT DISTINCT order_id FROM shop_order_details",
    }.items()
)

BACKUP_AND_IMPORT = """
SELECT 'backup' AS table_name, * FROM shop_customers
UNION ALL SELECT 'customers', * FROM shop_customers
UNION ALL
SELECT 'customers',
       (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + row_number() OVER (ORDER BY supplier_id),
       supplier_name, NULL, NULL, city, NULL, country
FROM shop_suppliers WHERE country = 'Germany'
"""

ARCHIVING_TOTALS = """
WITH early AS (SELECT order_id FROM shop_orders WHERE order_date < DATE '1997-01-01'),
old AS (SELECT product_id, quantity FROM shop_order_details SEMI JOIN early USING (order_id)),
recent AS (SELECT product_id, quantity FROM shop_order_details ANTI JOIN early USING (order_id)),
bulk AS (FROM recent WHERE quantity > 99),
archive AS (FROM old UNION ALL FROM bulk),
reduced AS (SELECT product_id, if(quantity > 99, quantity - 99, quantity) AS quantity FROM recent),
padded AS (FROM reduced UNION ALL VALUES (NULL, 10), (NULL, 10)),
kept AS (FROM padded WHERE quantity >= 10 OR quantity IS NULL),
sums_before AS (SELECT sum(quantity) AS quantity FROM recent GROUP BY product_id),
sums_after AS (SELECT sum(quantity) AS quantity FROM kept GROUP BY product_id),
steps(statement_no, n_affected, n_rows, total_quantity) AS (
    SELECT 1, count(*), count(*), sum(quantity) FROM old
    UNION ALL SELECT 2, (SELECT count(*) FROM old), count(*), sum(quantity) FROM recent
    UNION ALL SELECT 3, count(*), count(*), sum(quantity) FROM sums_before
    UNION ALL SELECT 4, (SELECT count(*) FROM bulk), count(*), sum(quantity) FROM archive
    UNION ALL SELECT 5, (SELECT count(*) FROM bulk), count(*), sum(quantity) FROM reduced
    UNION ALL SELECT 6, 2, count(*), sum(quantity) FROM padded
    UNION ALL SELECT 7, (SELECT count(*) FROM padded WHERE quantity < 10), count(*), sum(quantity) FROM kept
    UNION ALL SELECT 8, count(*), count(*), sum(quantity) FROM sums_after
    UNION ALL SELECT 9, count(*), count(*), sum(quantity) FROM archive
)
SELECT * REPLACE (total_quantity::BIGINT AS total_quantity) FROM steps
"""

BROKEN_REFERENCES = """
WITH bad_products AS (
    SELECT product_id FROM shop_products ANTI JOIN shop_suppliers USING (supplier_id) WHERE supplier_id IS NOT NULL
), bad_orders AS (
    SELECT order_id FROM shop_orders ANTI JOIN shop_customers USING (customer_id) WHERE customer_id IS NOT NULL
), judged(table_name, order_id, product_id, reason) AS (
    SELECT 'shop_order_details', order_id, product_id, CASE
        WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
        WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
        WHEN order_id IN (FROM bad_orders) THEN 'rejected_order'
        WHEN product_id IN (FROM bad_products) THEN 'rejected_product' END
    FROM shop_order_details
    UNION ALL SELECT 'shop_products', NULL, product_id, 'unknown_supplier' FROM bad_products
    UNION ALL SELECT 'shop_orders', order_id, NULL, 'unknown_customer' FROM bad_orders
)
SELECT *, count(*) AS n_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""
