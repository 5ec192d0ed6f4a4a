WITH combinations AS (
    SELECT DISTINCT i.product_bill_id, i.catalog_id, i.unit_price, t.transaction_id, t.creation_date, t.user_name, e.entity_code, e.entity_name, c.code, c.description
    FROM bill_catalog c JOIN bill_item i USING (catalog_id) JOIN bill_payment p ON p.bill_id = i.product_bill_id
    JOIN bill_txn t ON t.transaction_id = p.transaction_id AND t.bill_type = 'P' LEFT JOIN bill_entity e ON e.entity_id = t.entity_id
    WHERE c.catalog_id IN (55534, 55535, 55536) AND t.creation_date IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (item ORDER BY transaction_id) AS place, count(*) OVER item AS parts,
           CAST(abs(unit_price) * 100 AS HUGEINT) AS net, CAST(round(abs(unit_price) * 1.18, 0) * 100 AS HUGEINT) AS gross
    FROM combinations WINDOW item AS (PARTITION BY product_bill_id, catalog_id, unit_price)
)
SELECT product_bill_id, catalog_id, unit_price, transaction_id, strftime(creation_date, '%d/%m/%Y') AS DATE_VENTE,
       coalesce(nullif(upper(entity_code), ''), upper(entity_name)) AS CODE_LIBELLE, upper(entity_name) AS LIBELLE_AGENCE,
       $billing_app AS MODE_ACCES, 'VENTE D''EQUIPEMENT' AS ACTION, code AS CODE_EQUIPEMENT, description AS LIBELLE_EQUIPEMENT,
       CAST(sign(unit_price) * (gross // parts + CASE WHEN place <= gross % parts THEN 1 ELSE 0 END) * 0.01 AS DECIMAL(18,2)) AS MONTANT_TTC,
       CAST(sign(unit_price) * (net // parts + CASE WHEN place <= net % parts THEN 1 ELSE 0 END) * 0.01 AS DECIMAL(18,2)) AS MONTANT_HT,
       user_name AS RESPONSABLE_VENTE, 'NA' AS CONTACT_CLIENT
FROM numbered
