WITH $with_views
SELECT CODE_ENTITE, count(*) AS ROWS, count(DISTINCT PARTENAIRE) AS PARTNERS,
       count(DISTINCT (LIBELLE_ENTITE, TYPE, BASE_ORG, PARTENAIRE, GROUPEMENT)) = 1 AS IDENTICAL
FROM clean_agencies GROUP BY 1 HAVING count(*) >= 2
