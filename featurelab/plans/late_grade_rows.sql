-- late_grade_rows: reference definition in DuckDB SQL over the source tables.
SELECT g.person_uid, g.academic_period, g.gpa_type, g.gpa, g.activity_date,
       CAST(CAST(g.activity_date AS DATE) - c.end_date AS INTEGER) AS days_late
FROM term_gpa g JOIN academic_calendar c ON c.academic_period = g.academic_period
WHERE g.freeze_event = 'TERM_END' AND CAST(g.activity_date AS DATE) - c.end_date > 30
