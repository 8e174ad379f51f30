-- person_id_conflicts: reference definition in DuckDB SQL over the source tables.
SELECT person_uid,
       CAST(count(DISTINCT id) AS BIGINT) AS id_count,
       list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)) AS ids,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_id_rows
FROM term_gpa GROUP BY person_uid HAVING count(DISTINCT id) >= 2
