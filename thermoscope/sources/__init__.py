"""Readers for the raw inputs (declared schemas, batch and streaming) and the forecast fetcher."""
