"""Structured Streaming jobs: the same operators as the batch jobs, fed by
file or Kafka streams, checkpointed, and written into keyed Parquet tables
that are safe to replay."""
