-- calendar_check: reference definition in DuckDB SQL over the source tables.
WITH c AS (
  SELECT academic_period, end_date,
         lead(academic_period) OVER (ORDER BY academic_period) AS next_period,
         lead(start_date) OVER (ORDER BY academic_period) AS next_start
  FROM academic_calendar
)
SELECT academic_period, next_period,
       CAST(next_start - end_date AS INTEGER) AS days_to_next,
       CASE WHEN next_period IS NOT NULL THEN next_start - end_date <= 0 END AS overlaps,
       CASE WHEN next_period IS NOT NULL THEN next_period <> (CASE substr(academic_period, 5, 2)
            WHEN '10' THEN substr(academic_period, 1, 4) || '20'
            WHEN '20' THEN substr(academic_period, 1, 4) || '30'
            ELSE lpad(CAST(CAST(substr(academic_period, 1, 4) AS INTEGER) + 1 AS VARCHAR), 4, '0') || '10' END) END
         AS sequence_gap
FROM c
