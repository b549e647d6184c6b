-- Each valid record, with its turn among the revisions of its key and their number.
SELECT * EXCLUDE (faults, is_valid),
       row_number() OVER (PARTITION BY city_name, observation_time ORDER BY loaded_at, record_id) AS turn,
       count(*) OVER (PARTITION BY city_name, observation_time) AS turns
FROM $typed_records
WHERE is_valid
