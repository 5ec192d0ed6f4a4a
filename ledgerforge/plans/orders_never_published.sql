WITH $with_views,
kept AS (SELECT l.*, l.SDAN8 IN (SELECT ABAN8 FROM address_book WHERE ABAN8 IS NOT NULL) AS known FROM order_lines l
         WHERE trim(upper(SDDCTO), ' ') IN ('DV', 'TF') AND trim(SDLITM, ' ') IN ('ACTNTDEC', 'ACTNTANT', 'ACTNTCAB')),
days AS (SELECT (year(d) - 1900) * 1000 + dayofyear(d) AS ordinal FROM range($first_day, $last_day + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d))
SELECT * EXCLUDE (known), CASE WHEN known IS NOT TRUE THEN 'party' WHEN SDADDJ = 0 THEN 'not shipped' ELSE 'day' END AS REASON
FROM kept WHERE known IS NOT TRUE OR SDADDJ IS NULL OR SDADDJ NOT IN (SELECT ordinal FROM days)
