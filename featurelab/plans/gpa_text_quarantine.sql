-- gpa_text_quarantine: reference definition in DuckDB SQL over the source tables.
SELECT 'previous_education' AS source_table, person_uid, institution,
       CAST(NULL AS VARCHAR) AS subject, school_gpa AS gpa_text
FROM previous_education
WHERE school_gpa IS NOT NULL AND NOT regexp_full_match(trim(school_gpa), '[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT 'school_subject', person_uid, institution, subject, gpa
FROM school_subject
WHERE gpa IS NOT NULL AND NOT regexp_full_match(trim(gpa), '[0-9]+(\.[0-9]+)?')
