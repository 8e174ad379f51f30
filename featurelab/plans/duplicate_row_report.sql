-- duplicate_row_report: reference definition in DuckDB SQL over the source tables.
SELECT 'student_profile' AS table_name, CAST((SELECT count(*) FROM student_profile) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM student_profile)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM student_profile) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_profile)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'term_gpa' AS table_name, CAST((SELECT count(*) FROM term_gpa) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM term_gpa)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM term_gpa) - (SELECT count(*) FROM (SELECT DISTINCT * FROM term_gpa)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'previous_education' AS table_name, CAST((SELECT count(*) FROM previous_education) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM previous_education)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM previous_education) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_education)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'school_subject' AS table_name, CAST((SELECT count(*) FROM school_subject) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM school_subject)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM school_subject) - (SELECT count(*) FROM (SELECT DISTINCT * FROM school_subject)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'person_detail' AS table_name, CAST((SELECT count(*) FROM person_detail) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM person_detail)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM person_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_detail)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'fin_aid_year' AS table_name, CAST((SELECT count(*) FROM fin_aid_year) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fin_aid_year)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM fin_aid_year) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fin_aid_year)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'institution' AS table_name, CAST((SELECT count(*) FROM institution) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM institution)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM institution) - (SELECT count(*) FROM (SELECT DISTINCT * FROM institution)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'school_cluster' AS table_name, CAST((SELECT count(*) FROM school_cluster) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM school_cluster)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM school_cluster) - (SELECT count(*) FROM (SELECT DISTINCT * FROM school_cluster)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'academic_calendar' AS table_name, CAST((SELECT count(*) FROM academic_calendar) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM academic_calendar)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM academic_calendar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM academic_calendar)) AS BIGINT) AS extra_copies
UNION ALL
SELECT 'build_log' AS table_name, CAST((SELECT count(*) FROM build_log) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM build_log)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM build_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM build_log)) AS BIGINT) AS extra_copies
