SELECT *, coalesce(gap_days < 0, false) AS is_overlap
FROM (SELECT travel_code, owner_code, row_number() OVER own_trips AS trip_no, start_date, end_date,
             (start_date - max(end_date) OVER (own_trips ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INT
                 AS gap_days
      FROM flown_trips
      WHERE owner_code IS NOT NULL AND start_date IS NOT NULL
      WINDOW own_trips AS (PARTITION BY owner_code ORDER BY start_date, end_date, travel_code))
