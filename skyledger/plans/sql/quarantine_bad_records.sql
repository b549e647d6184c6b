SELECT record_id, fault.name AS column_name, load_id, fault.reason AS reason
FROM (SELECT record_id, load_id, unnest(faults) AS fault FROM $typed_records)
