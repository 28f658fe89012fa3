-- County-years of the grid without usable population.
final AS (
SELECT cy.fips, cy.year, cy.state,
       CASE WHEN pn.fips IS NULL THEN 'no_row' WHEN pn.poptot IS NULL THEN 'null' ELSE 'zero' END AS cause
FROM (SELECT DISTINCT fips, year, state FROM spine) cy
LEFT JOIN pop_named pn ON pn.fips = cy.fips AND pn.year = cy.year AND pn.state = cy.state
WHERE pn.fips IS NULL OR pn.poptot IS NULL OR pn.poptot = 0
)
SELECT * FROM final
