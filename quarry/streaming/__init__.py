"""Structured Streaming jobs: file ingestion with exactly-once appends, running totals and change-feed
merges. Each job runs with an ``availableNow`` trigger (process what has arrived, then stop) and keeps its
progress in a checkpoint folder, so running it again resumes where it stopped."""
