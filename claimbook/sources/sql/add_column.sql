SELECT *, TIMESTAMP '2025-07-01 06:00:00' AS created_at FROM bronze_members
