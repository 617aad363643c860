"""citysense: Spark jobs for urban air-sensor data.

The package ingests sensor readings from landed API pages, broker topics and
the historical CSV digest, decodes and validates them, keeps air-quality
measurements, enriches them with node location and sensor unit, and stores
them in time-chunked tables. Every job is a DataFrame plan that Spark
partitions and shuffles; the same operators serve batch and streaming input.
"""

__all__ = ["settings"]
