-- Applications with impossible dates as of 2024-04-01.
WITH d AS (
  SELECT application_id, applicant.family_name AS family_name, applicant.given_name AS given_name,
    try_strptime(applicant.date_of_birth, '%Y-%m-%d')::DATE AS dob, try_strptime(filing_date, '%Y-%m-%d')::DATE AS filed
  FROM applications WHERE applicant IS NOT NULL
), i AS (
  SELECT application_id, family_name, given_name,
    CASE WHEN dob > DATE '2024-04-01' THEN 'Future date of birth'
         WHEN filed > DATE '2024-04-01' THEN 'Future filing date'
         WHEN dob > filed THEN 'DOB after filing date'
         WHEN (filed - dob) / 365.0 > 120 THEN 'Age over 120' END AS issue
  FROM d
)
SELECT * FROM i WHERE issue IS NOT NULL
