"""Structured Streaming jobs that incrementally update tables from incoming texts, images and training logs."""
