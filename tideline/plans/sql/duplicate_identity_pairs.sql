-- Unordered pairs of applications sharing an SSN, an A-number, or family name, given name and birth date.
WITH k AS (
  SELECT application_id, 'SSN' AS match_type, applicant.ssn AS key,
         '***-**-' || right(applicant.ssn, 4) AS matched_value
  FROM applications WHERE applicant.ssn IS NOT NULL AND trim(applicant.ssn) <> ''
  UNION ALL
  SELECT application_id, 'A_NUMBER', a_number, a_number FROM applications
  WHERE a_number IS NOT NULL AND trim(a_number) <> ''
  UNION ALL
  SELECT application_id, 'NAME_DOB',
         to_json([applicant.family_name, applicant.given_name, applicant.date_of_birth])::VARCHAR,
         applicant.family_name || ', ' || applicant.given_name || ' (' || applicant.date_of_birth || ')'
  FROM applications
  WHERE applicant.family_name IS NOT NULL AND applicant.given_name IS NOT NULL AND applicant.date_of_birth IS NOT NULL
)
SELECT DISTINCT a.application_id AS application_id_1, b.application_id AS application_id_2, a.match_type,
  a.matched_value, CASE WHEN a.match_type = 'NAME_DOB' THEN 'HIGH' ELSE 'EXACT' END AS confidence
FROM k a JOIN k b ON a.match_type = b.match_type AND a.key = b.key AND a.application_id < b.application_id
