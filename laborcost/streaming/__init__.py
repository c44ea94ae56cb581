"""Structured Streaming jobs that keep tables current as survey deliveries and
API responses arrive. Each micro-batch is merged into its tables with
``foreachBatch``; progress is kept in the stream's checkpoint folder."""
