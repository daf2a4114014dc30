"""Structured Streaming jobs that keep warehouse tables current between daily runs."""
