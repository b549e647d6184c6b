WITH audited AS (
    SELECT *, try_cast(raw_payload AS JSON) AS document,
           if(json_type(document, measure) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(document ->> measure AS DECIMAL(36, 2)), NULL) AS audit
    FROM $raw_values
    WHERE city_name IS NOT NULL AND json_type(try_cast(raw_payload AS JSON)) = 'OBJECT'
)
SELECT city_name, measure, count(*) AS audited_rows, count(*) FILTER (audit IS DISTINCT FROM value) AS stale_rows,
       max(abs(audit - value))::DECIMAL(18, 2) AS max_shift
FROM audited
GROUP BY ALL
