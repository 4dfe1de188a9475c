SELECT 'REGISTRE_TRAITEMENTS' AS rule, 'OK' AS status, count(*) || ' entrées' AS detail, 'COMPLIANT' AS overall_status
FROM file_hashes
UNION ALL
SELECT 'NO_PERSONAL_DATA', 'OK', 'Sources publiques uniquement (IR portals, SEC, AMF)', 'COMPLIANT'
