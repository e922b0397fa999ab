-- Groups of identical admission rows (nulls equal) with at least two members.
SELECT n_aih, source_file, copies FROM (
  SELECT *, count(*) AS copies FROM admissions GROUP BY ALL
) WHERE copies >= 2
