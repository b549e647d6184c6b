WITH compared AS (
    SELECT *, (count(*) OVER recent)::INT AS baseline_days,
           if(count(*) OVER recent >= 7, round(avg(mean_celsius * 100) OVER recent) / 100, NULL)::DECIMAL(5, 2) AS baseline_celsius,
           if(count(DISTINCT mean_celsius) OVER recent > 1, stddev_samp(mean_celsius) OVER recent, NULL) AS spread,
           max(mean_celsius) OVER earlier AS record
    FROM $daily_means
    WINDOW recent AS (PARTITION BY city_name ORDER BY observation_date RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING),
           earlier AS (PARTITION BY city_name ORDER BY observation_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (spread, record), (mean_celsius - baseline_celsius)::DECIMAL(6, 2) AS anomaly_celsius,
       anomaly_celsius / spread AS z_score, (mean_celsius > record) IS TRUE AS is_record
FROM compared
