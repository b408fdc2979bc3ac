-- Mean numeric form of the loan table's validation columns.
SELECT 'created_at' AS column, CAST(AVG(CAST(floor(epoch(created_at)) AS DECIMAL(38,9))) AS DOUBLE) AS avg_value, COUNT(created_at) AS values FROM loans UNION ALL SELECT 'updated_at' AS column, CAST(AVG(CAST(floor(epoch(updated_at)) AS DECIMAL(38,9))) AS DOUBLE) AS avg_value, COUNT(updated_at) AS values FROM loans UNION ALL SELECT 'user_id' AS column, CAST(AVG(CAST(user_id AS DECIMAL(38,9))) AS DOUBLE) AS avg_value, COUNT(user_id) AS values FROM loans
