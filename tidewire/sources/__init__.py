"""Readers for the ingestion inputs."""
