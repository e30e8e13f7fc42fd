-- DuckDB strips all combining marks, not only the nonspacing ones; for Latin text that is the same.
SELECT spelling, uses,
       first_value(spelling) OVER (PARTITION BY trim(regexp_replace(lower(strip_accents(spelling)), ' +', ' ', 'g'), ' ')
                                   ORDER BY uses DESC, spelling) AS preferred
FROM (SELECT spelling, count(*) AS uses
      FROM (SELECT unnest([origin, destination]) AS spelling FROM flights_feed
            UNION ALL SELECT place FROM hotels_feed)
      WHERE spelling IS NOT NULL
      GROUP BY spelling)
