SELECT response_id, load_id, city_id, status, CASE status WHEN 'ok' THEN length WHEN 'empty' THEN 0 END AS hours
FROM $judged_responses
