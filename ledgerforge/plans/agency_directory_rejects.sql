SELECT *, concat_ws(',', CASE WHEN CODE_ENTITE IS NULL THEN 'CODE_ENTITE' END,
                         CASE WHEN LIBELLE_ENTITE IS NULL THEN 'LIBELLE_ENTITE' END,
                         CASE WHEN TYPE IS NULL THEN 'TYPE' END,
                         CASE WHEN BASE_ORG IS NULL THEN 'BASE_ORG' END,
                         CASE WHEN PARTENAIRE IS NULL THEN 'PARTENAIRE' END,
                         CASE WHEN GROUPEMENT IS NULL THEN 'GROUPEMENT' END) AS MISSING
FROM agency_directory
WHERE CODE_ENTITE IS NULL OR LIBELLE_ENTITE IS NULL OR TYPE IS NULL OR BASE_ORG IS NULL
   OR PARTENAIRE IS NULL OR GROUPEMENT IS NULL
