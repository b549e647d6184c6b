FROM $build_fact_observations
SELECT fact_weather_key, city_name, observation_time, temperature_celsius
WHERE abs(temperature_celsius) > 60
