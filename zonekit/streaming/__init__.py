"""Structured Streaming jobs: windowed request counts, log metrics and streamed answering."""
