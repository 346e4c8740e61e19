SELECT 'analyst' AS caller, * REPLACE ('****' AS date_of_birth) FROM bronze_members
UNION ALL
SELECT 'auditor', * FROM bronze_members
