-- Screened opioid deaths per year and month name.
final AS (
SELECT year, month_name, count(*) AS deaths FROM (SELECT year, CASE month WHEN 1 THEN 'january' WHEN 2 THEN 'february' WHEN 3 THEN 'march' WHEN 4 THEN 'april' WHEN 5 THEN 'may' WHEN 6 THEN 'june' WHEN 7 THEN 'july' WHEN 8 THEN 'august' WHEN 9 THEN 'september' WHEN 10 THEN 'october' WHEN 11 THEN 'november' WHEN 12 THEN 'december' END AS month_name FROM valid_o)
WHERE month_name IS NOT NULL GROUP BY year, month_name
)
SELECT * FROM final
