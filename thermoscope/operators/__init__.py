"""DataFrame -> DataFrame operators: history, monthly anomalies, reports, trends, nearest station, live, logs."""
