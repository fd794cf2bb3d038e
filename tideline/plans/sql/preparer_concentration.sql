-- Preparers with more than three applications.
WITH c AS (SELECT application_id, unnest(contacts) AS c FROM applications)
SELECT c.family_name AS family_name, c.given_name AS given_name, count(DISTINCT application_id) AS app_count
FROM c WHERE upper(trim(c.contact_type)) = 'PREPARER' AND c.family_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT application_id) > 3
