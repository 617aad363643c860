"""Readers for the broker topic, API feed pages, digest files and registries."""
