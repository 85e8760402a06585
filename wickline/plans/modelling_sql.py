"""Brute-force DuckDB SQL equivalents of the queries in :mod:`wickline.plans.modelling` that have exact results."""

from wickline.plans.shared_sql import RETURNS

RETURN_PROFILES = f"""(
    WITH recent AS (SELECT * FROM {RETURNS} WHERE price_date BETWEEN '2023-12-28' AND '2024-01-26'),
         days AS (SELECT coin_id, DATE '2023-12-28' + unnest(range(30))::INT AS price_date
                  FROM recent GROUP BY coin_id HAVING count(*) >= 20)
    SELECT coin_id, price_date, coalesce(daily_return, 0) AS change
    FROM days LEFT JOIN recent USING (coin_id, price_date)
    QUALIFY count(DISTINCT change) OVER (PARTITION BY coin_id) > 1)"""

_CORRELATIONS = f"""(
    WITH profiles AS MATERIALIZED {RETURN_PROFILES}
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, corr(a.change, b.change) AS correlation
    FROM profiles a JOIN profiles b USING (price_date) GROUP BY ALL)"""

LOOKALIKE_COINS = (
    f"SELECT * FROM {_CORRELATIONS} WHERE coin_a < coin_b AND correlation >= 0.95"
)

LINKED_COIN_GROUPS = f"""
    WITH RECURSIVE linked AS MATERIALIZED (SELECT coin_a, coin_b FROM {_CORRELATIONS} WHERE correlation >= 0.9),
    reached AS (
        SELECT * FROM linked
        UNION SELECT reached.coin_a, linked.coin_b FROM reached JOIN linked ON linked.coin_a = reached.coin_b)
    SELECT coin_a AS coin_id, min(coin_b) AS group_id, count(*) AS group_size,
           (SELECT count(*) - 1 FROM linked WHERE linked.coin_a = reached.coin_a) AS links
    FROM reached GROUP BY coin_a"""
