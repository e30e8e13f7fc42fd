SELECT user_code, row_number() OVER by_spend AS ranking, spend,
       sum(spend) OVER by_spend::DECIMAL(28,2) AS running_spend,
       sum(spend) OVER by_spend::DOUBLE / sum(spend) OVER ()::DOUBLE AS running_share
FROM (SELECT user_code, sum(amount)::DECIMAL(28,2) AS spend FROM bookings GROUP BY user_code)
WHERE user_code IS NOT NULL AND spend > 0
WINDOW by_spend AS (ORDER BY spend DESC, user_code)
