WITH active AS (
    SELECT company, date_trunc('month', day) AS month, sum(amount) AS spend FROM counted_bookings GROUP BY ALL
),
months AS (
    SELECT company, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM active
    GROUP BY company
),
filled AS (
    SELECT m.company, m.month, coalesce(a.spend, 0)::DECIMAL(28,2) AS spend
    FROM months m LEFT JOIN active a ON a.company IS NOT DISTINCT FROM m.company AND a.month = m.month
)
SELECT company, strftime(month, '%Y%m')::INT AS yearmo, spend,
       sum(spend) OVER (PARTITION BY company, year(month) ORDER BY month)::DECIMAL(28,2) AS year_to_date,
       (spend - lag(spend) OVER (PARTITION BY company ORDER BY month))::DECIMAL(28,2) AS spend_change
FROM filled
