"""Streaming jobs that incrementally update tables from a log that arrives as Parquet files.

Each job reads the shop's tables from `input_dir` and commits one snapshot to `output_dir` per batch. Given an
`inbox`, it processes the files available there and can be rerun as more arrive. Without one, it runs a
backfill: the log in `input_dir` is split into `batches` parts and delivered in logging order.

Jobs that apply rows in event-time order buffer the last hour to allow for late data. Running one with `close`
signals the end of the log and flushes that buffer too. A backfill does this automatically.
"""
