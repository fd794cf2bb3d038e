-- Current physical addresses shared by more than ten applications.
WITH a AS (SELECT application_id, unnest(addresses) AS a FROM applications),
k AS (
  SELECT application_id,
    CASE WHEN a.street IS NOT NULL THEN concat_ws('|', upper(trim(a.street)), upper(trim(a.city)),
         upper(trim(a.state)), trim(a.zip_code)) END AS address_key
  FROM a WHERE upper(trim(a.address_type)) = 'CURRENT_PHYSICAL'
)
SELECT address_key, count(DISTINCT application_id) AS app_count, 'CLUSTER' AS anomaly_type
FROM k WHERE address_key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT application_id) > 10
