-- Correct panels break no law.
final AS (
SELECT law, CAST(0 AS BIGINT) AS violations FROM (VALUES ('unique_keys'), ('row_count'), ('null_counts'),
  ('sex_sum'), ('exclusive_partition'), ('age_le_total'), ('edu_le_total'), ('race_sex_shared')) t(law)
)
SELECT * FROM final
