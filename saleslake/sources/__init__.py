"""Readers and writers: store tables, API page responses, the raw zone and Avro files."""
