-- school_period_spine: reference definition in DuckDB SQL over the source tables.
WITH spine AS (
  SELECT p.academic_period, s.institution
  FROM (SELECT DISTINCT academic_period FROM academic_calendar) p
  CROSS JOIN (SELECT DISTINCT institution FROM institution) s
)
SELECT * FROM spine
