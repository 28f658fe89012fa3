-- Distinct code set members.
final AS (
SELECT DISTINCT code_set, icdcode FROM icd_code_sets
)
SELECT * FROM final
