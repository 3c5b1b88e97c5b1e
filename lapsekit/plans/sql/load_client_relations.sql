-- One row per client whose relationship rows agree, value as stored.
SELECT client_id, min(quali_relation) AS quali_relation
FROM (SELECT DISTINCT client_id, quali_relation FROM client_relations WHERE client_id IS NOT NULL)
GROUP BY client_id HAVING count(*) = 1
