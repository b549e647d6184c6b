WITH hours AS $build_fact_observations
FROM $daily_figures
