-- Mean percent of colonies impacted per region, cause and year.
SELECT state, ansi, affected_by, year, state_code, avg(pct_impacted) AS pct_impacted
FROM colony_survey
WHERE state IS NOT NULL AND ansi IS NOT NULL AND affected_by IS NOT NULL
  AND year IS NOT NULL AND state_code IS NOT NULL
GROUP BY state, ansi, affected_by, year, state_code
