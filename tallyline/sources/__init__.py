"""Input sources: Parquet topic dumps and live Kafka topics."""
