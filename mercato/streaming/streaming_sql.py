"""DuckDB statements stating the final results of the streaming jobs."""

PURCHASE_COUNT_BY_COUNTRY = """
WITH w AS (SELECT txn_id, country FROM (
  SELECT txn_id, country, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at, country NULLS LAST) AS rn
  FROM purchases) WHERE rn = 1)
SELECT country, count(*) AS n FROM w WHERE country IS NOT NULL GROUP BY country
"""

PURCHASE_INGEST = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, price DESC NULLS LAST,
    transaction_date DESC NULLS LAST, product DESC NULLS LAST, payment_type DESC NULLS LAST, customer_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, account_created DESC NULLS LAST, last_login DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
  FROM purchases) WHERE rn = 1)
SELECT txn_id, transaction_date, product, CAST(trim(price) AS BIGINT) AS price, payment_type, customer_name,
       trim(city) AS city, state, country, loaded_at
FROM cur WHERE regexp_full_match(trim(price), '[0-9]+') AND country IS NOT NULL
"""

PURCHASE_DAILY_TOTALS = """
WITH r AS (SELECT CAST(transaction_date AS DATE) AS day, country,
                  loaded_at > transaction_date + INTERVAL 48 HOUR AS late,
                  CASE WHEN regexp_full_match(trim(price), '[0-9]+') THEN CAST(trim(price) AS BIGINT) END AS price
           FROM purchases WHERE country IS NOT NULL)
SELECT day, country, count(*) FILTER (WHERE NOT late) AS on_time_n,
       CAST(coalesce(sum(price) FILTER (WHERE NOT late), 0) AS BIGINT) AS on_time_total,
       count(*) FILTER (WHERE late) AS late_n
FROM r GROUP BY day, country
"""

TEXT_WORD_COUNT = """
SELECT word, count(*) AS n FROM (
  SELECT regexp_replace(unnest(string_split(line, ' ')), '[^A-Za-z0-9]', '', 'g') AS word FROM text_lines)
GROUP BY word
"""
