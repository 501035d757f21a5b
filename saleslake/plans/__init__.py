"""The sales ingestion jobs: land raw JSON, stage Avro, publish to the lake, and log each run."""
