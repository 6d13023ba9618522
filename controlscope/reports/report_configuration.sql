-- The report catalogue, numbered in code order.
SELECT *, row_number() OVER (ORDER BY lower(rtrim(rpt_code, ' ')), rpt_code) AS line_number
FROM report_catalog
