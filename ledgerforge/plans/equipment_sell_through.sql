WITH $with_views,
items AS (SELECT DISTINCT code, CASE catalog_id WHEN 55534 THEN 'ACTNTDEC' WHEN 55535 THEN 'ACTNTANT' ELSE 'ACTNTCAB' END AS ITEM
          FROM bill_catalog WHERE catalog_id IN (55534, 55535, 55536)),
moves AS (
  SELECT CODE_ENTITE, CODE_EQUIPEMENT AS ITEM, DATE_VENTE, CAST(trunc(COALESCE(MONTANT_HT, 0)) AS HUGEINT) AS o, 0 AS s FROM order_extract_all
  UNION ALL
  SELECT CODE_ENTITE, ITEM, DATE_VENTE, 0, CASE WHEN ACTION = 'RETOUR' THEN -abs(a) ELSE a END
  FROM (SELECT t.*, ITEM, CASE WHEN isfinite(MONTANT_HT) AND abs(MONTANT_HT) < 9.2e18 THEN CAST(trunc(MONTANT_HT) AS HUGEINT) ELSE 0 END AS a
        FROM billing_typed_all t JOIN items ON code = CODE_EQUIPEMENT)
),
months AS (SELECT trim(upper(CODE_ENTITE), ' ') AS CODE, ITEM, substr(DATE_VENTE, 1, 6) AS MONTH, sum(o) AS ORDERED, sum(s) AS SOLD
           FROM moves WHERE trim(CODE_ENTITE, ' ') <> '' AND DATE_VENTE >= '1900' GROUP BY 1, 2, 3)
SELECT CODE, ITEM, MONTH, CAST(ORDERED AS DECIMAL(38,0)) AS ORDERED, CAST(SOLD AS DECIMAL(38,0)) AS SOLD,
       CAST(sum(ORDERED - SOLD) OVER (PARTITION BY CODE, ITEM ORDER BY MONTH) AS DECIMAL(38,0)) AS BALANCE FROM months
