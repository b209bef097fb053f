-- one frontier URI per distinct seed id
SELECT DISTINCT seed_id, 'sn://id' || CAST(seed_id AS VARCHAR) AS uri FROM seed_ids
