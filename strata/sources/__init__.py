"""Sources and sinks: the CSV landing area and the Parquet layer tables."""
