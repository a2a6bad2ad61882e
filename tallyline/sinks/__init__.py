"""Output sinks: Parquet folders with exactly-once batch commits, and Kafka topics."""
