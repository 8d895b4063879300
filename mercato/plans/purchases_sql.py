"""DuckDB statements stating the results of the purchase queries.

Each statement reads the raw ``purchases`` table and states the result of
the like-named function in :mod:`mercato.plans.purchases` independently of
Spark; the tests run both and compare.
"""

# Valid price as a whole number, or NULL.
_PRICE = "CASE WHEN regexp_full_match(trim(price), '[0-9]+') THEN CAST(trim(price) AS BIGINT) END"

_PRICED = f"(SELECT * REPLACE ({_PRICE} AS price) FROM purchases) p WHERE price IS NOT NULL"

COUNT_BY_COUNTRY = """
SELECT country, count(*) AS n FROM purchases WHERE country IS NOT NULL GROUP BY country
"""

TOTAL_BY_COUNTRY = f"""
SELECT country, CAST(sum(price) AS BIGINT) AS total FROM {_PRICED} AND country IS NOT NULL GROUP BY country
"""

MEAN_PRICE_BY_COUNTRY = f"""
SELECT country, avg(price)::DOUBLE AS mean, count(*) AS n FROM {_PRICED} AND country IS NOT NULL GROUP BY country
"""

TOTAL_BY_PRODUCT = f"""
SELECT product, CAST(sum(price) AS BIGINT) AS total FROM {_PRICED} GROUP BY product
"""

TOTAL_BY_PRODUCT_PAYMENT = f"""
SELECT product, payment_type, CAST(sum(price) AS BIGINT) AS total FROM {_PRICED} GROUP BY product, payment_type
"""

GRAND_TOTALS = f"""
SELECT CAST(coalesce(sum(price), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(price) FILTER (WHERE product = 'Premium'), 0) AS BIGINT) AS product_total
FROM {_PRICED}
"""

COUNT_BY_CITY_PAYMENT = """
SELECT country, trim(city) AS city, payment_type, count(*) AS n FROM purchases
WHERE country IS NOT NULL AND city IS NOT NULL AND payment_type IS NOT NULL
GROUP BY country, trim(city), payment_type
"""

TOP_PAYMENT_BY_CITY = f"""
SELECT country, city, arg_min(payment_type, (-n, payment_type)) AS payment_type
FROM ({COUNT_BY_CITY_PAYMENT}) c GROUP BY country, city
"""

_CITY_TOTALS = f"""
WITH v AS (SELECT country, trim(city) AS city, price FROM {_PRICED} AND country IS NOT NULL),
     m AS (SELECT country, avg(price)::DOUBLE AS mean FROM v GROUP BY country),
     c AS (SELECT country, city, sum(price) AS city_total FROM v WHERE city IS NOT NULL GROUP BY country, city)
"""

CITIES_ABOVE_MEAN = _CITY_TOTALS + """
SELECT m.country, m.mean,
       coalesce(list_sort(list(c.city) FILTER (WHERE c.city_total >= m.mean)), []) AS cities
FROM m LEFT JOIN c ON c.country = m.country GROUP BY m.country, m.mean
"""

CITY_MEMBERS_ABOVE_MEAN = _CITY_TOTALS + """
SELECT c.country, c.city, CAST(c.city_total AS BIGINT) AS city_total, m.mean
FROM c JOIN m ON c.country = m.country WHERE c.city_total >= m.mean
"""

COUNTRY_NEAREST_MEAN = f"""
WITH t AS (SELECT country, sum(price) AS total FROM {_PRICED} AND country IS NOT NULL GROUP BY country),
     s AS (SELECT avg(total)::DOUBLE AS mean, median(total)::DOUBLE AS median FROM t)
SELECT s.mean, s.median, (SELECT arg_min(country, (abs(total - s.mean), country)) FROM t) AS country FROM s
"""

PURCHASES_PROFILE = """
SELECT column_name, data_type, n_rows, n_nulls FROM (
  UNPIVOT (SELECT count(*) AS n_rows,
      count(*) - count(txn_id) AS txn_id, count(*) - count(transaction_date) AS transaction_date,
      count(*) - count(product) AS product, count(*) - count(price) AS price,
      count(*) - count(payment_type) AS payment_type, count(*) - count(customer_name) AS customer_name,
      count(*) - count(city) AS city, count(*) - count(state) AS state, count(*) - count(country) AS country,
      count(*) - count(account_created) AS account_created, count(*) - count(last_login) AS last_login,
      count(*) - count(latitude) AS latitude, count(*) - count(longitude) AS longitude,
      count(*) - count(loaded_at) AS loaded_at FROM purchases)
  ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_nulls) u
JOIN (VALUES ('txn_id', 'bigint'), ('transaction_date', 'timestamp_ntz'), ('product', 'string'),
      ('price', 'string'), ('payment_type', 'string'), ('customer_name', 'string'), ('city', 'string'),
      ('state', 'string'), ('country', 'string'), ('account_created', 'timestamp_ntz'),
      ('last_login', 'timestamp_ntz'), ('latitude', 'double'), ('longitude', 'double'),
      ('loaded_at', 'timestamp_ntz')) t(name, data_type) ON t.name = u.column_name
"""

INGEST = f"""
SELECT txn_id, transaction_date, product, {_PRICE} AS price, payment_type, customer_name,
       trim(city) AS city, state, country, loaded_at
FROM purchases WHERE {_PRICE} IS NOT NULL AND country IS NOT NULL
"""

# Latest delivery first; the remaining columns make ties repeatable.
_LATEST = ("loaded_at DESC, price DESC NULLS LAST, transaction_date DESC NULLS LAST, product DESC NULLS LAST, payment_type DESC NULLS LAST, customer_name DESC NULLS LAST, city DESC NULLS LAST, "
           "state DESC NULLS LAST, country DESC NULLS LAST, account_created DESC NULLS LAST, last_login DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST")

UPSERT = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {_LATEST}) AS rn
  FROM purchases) WHERE rn = 1
"""

QUARANTINE = f"""
SELECT *, CASE WHEN {_PRICE} IS NULL THEN 'bad_price' ELSE 'no_country' END AS reason
FROM purchases WHERE {_PRICE} IS NULL OR country IS NULL
"""

MONTHLY_REPORT = f"""
WITH versions AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_PRICE} AS amount FROM purchases),
     closes AS (SELECT DISTINCT txn_id, month AS closing FROM versions),
     current AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY {_LATEST}) = 1),
     closed AS (SELECT * FROM versions JOIN closes USING (txn_id) WHERE loaded_at < closing + INTERVAL 1 MONTH
                QUALIFY row_number() OVER (PARTITION BY txn_id, closing ORDER BY {_LATEST}) = 1)
SELECT country, month, CAST(sum(n) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(closing_total) AS BIGINT) AS closing_total
FROM (SELECT country, month, 1 AS n, amount AS total, 0 AS closing_total FROM current WHERE amount IS NOT NULL
      UNION ALL SELECT country, month, 0, 0, amount FROM closed WHERE amount IS NOT NULL AND month = closing)
WHERE country IS NOT NULL GROUP BY ALL
"""

_VALUES = ["transaction_date", "product", "price", "payment_type", "customer_name", "city", "state", "country",
           "account_created", "last_login", "latitude", "longitude"]
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VALUES)

HISTORY = f"""
WITH states AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY txn_id, loaded_at ORDER BY {_LATEST}) = 1),
     steps AS (SELECT *, row_number() OVER w AS step, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS differing
               FROM states WINDOW w AS (PARTITION BY txn_id ORDER BY loaded_at))
SELECT txn_id, row_number() OVER w AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       CASE WHEN step = 1 THEN [] ELSE differing END AS changed, {", ".join(_VALUES)}
FROM steps WHERE step = 1 OR len(differing) > 0 WINDOW w AS (PARTITION BY txn_id ORDER BY loaded_at)
"""
