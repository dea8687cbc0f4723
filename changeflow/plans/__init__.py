"""Query plans: functions of (SparkSession, data directory) returning a DataFrame."""
