-- date_to_term: reference definition in DuckDB SQL over the source tables.
SELECT b.table_name, b.action, b.object_type, b.built_at,
       (SELECT min(academic_period) FROM academic_calendar WHERE CAST(b.built_at AS DATE) BETWEEN start_date AND end_date) AS academic_period
FROM build_log b
