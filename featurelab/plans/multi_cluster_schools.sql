-- multi_cluster_schools: reference definition in DuckDB SQL over the source tables.
SELECT institution, CAST(count(DISTINCT cluster) AS BIGINT) AS cluster_count,
       list_sort(list(DISTINCT cluster)) AS clusters, CAST(count(*) AS BIGINT) AS row_count
FROM school_cluster GROUP BY institution HAVING count(DISTINCT cluster) >= 2
