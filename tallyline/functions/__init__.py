"""Column expressions for exact decimals, local timestamps, strict JSON and Avro frames."""
