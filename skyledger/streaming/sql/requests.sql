-- Each distinct response without its body, and whether it failed.
SELECT DISTINCT * EXCLUDE (body), (http_status < 400) IS NOT TRUE AS failed
FROM forecast_responses
