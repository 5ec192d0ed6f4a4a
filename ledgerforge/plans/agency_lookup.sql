WITH $with_views
SELECT b.*, g.CODE_ENTITE AS AG_CODE_ENTITE, g.LIBELLE_ENTITE AS AG_LIBELLE_ENTITE, g.TYPE AS AG_TYPE,
       g.BASE_ORG AS AG_BASE_ORG, g.PARTENAIRE AS AG_PARTENAIRE, g.GROUPEMENT AS AG_GROUPEMENT
FROM billing_export b LEFT JOIN clean_agencies g ON g.CODE_ENTITE = trim(b.CODE_LIBELLE, ' ')
