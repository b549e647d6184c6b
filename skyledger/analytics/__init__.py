"""Analytics on hourly time series and forecast revisions."""
