-- stale_by_age: reference definition in DuckDB SQL over the source tables.
WITH last_create AS (
  SELECT table_name, max(built_at) AS last_built FROM build_log
  WHERE action = 'CREATE' AND object_type = 'TABLE' GROUP BY table_name
)
SELECT t.table_name, l.last_built,
       CAST(DATE '2027-01-06' - CAST(l.last_built AS DATE) AS INTEGER) AS age_days,
       coalesce(DATE '2027-01-06' - CAST(l.last_built AS DATE) > 7, false) AS stale,
       l.last_built IS NULL AS never_built
FROM (VALUES ('feat_labels.first_term_labels'), ('feat_demo.high_school'), ('feat_demo.hs_inst_gpa'), ('feat_demo.hs_core_gpa'), ('feat_demo.person_feats'), ('feat_demo.zip_income'), ('feat_demo.hs_admit_rate')) t(table_name) LEFT JOIN last_create l ON l.table_name = t.table_name
