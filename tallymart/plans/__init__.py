"""Idempotent jobs that read warehouse tables and publish new ones."""
