"""Text operators for preparing training data: formatting, filtering, matching, sharding."""
