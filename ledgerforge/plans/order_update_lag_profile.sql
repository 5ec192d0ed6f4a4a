WITH d AS (
  SELECT trim(upper(SDDCTO), ' ') AS DOC_TYPE,
         CASE WHEN SDTRDJ > 0 AND SDTRDJ % 1000 >= 1 AND SDTRDJ % 1000 <= dayofyear(make_date(1900 + SDTRDJ // 1000, 12, 31))
              THEN make_date(1900 + SDTRDJ // 1000, 1, 1) + CAST(SDTRDJ % 1000 - 1 AS INTEGER) END AS t,
         CASE WHEN SDADDJ > 0 AND SDADDJ % 1000 >= 1 AND SDADDJ % 1000 <= dayofyear(make_date(1900 + SDADDJ // 1000, 12, 31))
              THEN make_date(1900 + SDADDJ // 1000, 1, 1) + CAST(SDADDJ % 1000 - 1 AS INTEGER) END AS a
  FROM order_lines)
SELECT DOC_TYPE, CAST(a - t AS INTEGER) AS LAG_DAYS, count(*) AS LINES FROM d
WHERE a IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
