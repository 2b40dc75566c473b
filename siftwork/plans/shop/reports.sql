-- The shop's standing reports, in Spark SQL. Table and column names may be written in any case.

-- report: customers
SELECT * FROM Shop_Customers;

-- report: mexico
SELECT * FROM shop_customers WHERE Country = 'Mexico';

-- report: countries
SELECT DISTINCT country FROM shop_customers;

-- report: partner_countries
SELECT country FROM shop_customers
UNION
SELECT country FROM shop_suppliers;

-- report: large_countries
SELECT country, count(*) AS n_customers
FROM shop_customers
GROUP BY country
HAVING n_customers > 5;

-- report: mid_price
SELECT product_id, product_name, price FROM shop_products WHERE price BETWEEN 10 AND 20;

-- report: categories
SELECT category_id, count(*) AS n_products FROM shop_products GROUP BY category_id;

-- report: customer_orders
-- The orders of the hundred busiest customers are spread over many tasks, each of which gets a copy of the customer.
WITH busiest AS (
    SELECT customer_id, 256 AS n_salts FROM shop_orders GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 100
), salted_orders AS (
    SELECT /*+ BROADCAST(busiest) */ *, pmod(hash(order_id), coalesce(n_salts, 1)) AS salt
    FROM shop_orders LEFT JOIN busiest USING (customer_id)
), salted_customers AS (
    SELECT /*+ BROADCAST(busiest) */ customer_id, customer_name, explode(sequence(0, coalesce(n_salts, 1) - 1)) AS salt
    FROM shop_customers LEFT JOIN busiest USING (customer_id)
)
SELECT order_id, customer_id, customer_name, order_date
FROM salted_orders JOIN salted_customers USING (customer_id, salt);

-- report: idle_customers
SELECT customer_id, customer_name
FROM shop_customers ANTI JOIN (SELECT DISTINCT customer_id FROM shop_orders) USING (customer_id);

-- report: order_quantities
SELECT order_id, sum(quantity) AS total_quantity FROM shop_order_details GROUP BY order_id;
