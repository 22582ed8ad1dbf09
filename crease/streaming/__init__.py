"""Incremental and streaming upkeep of the stored tables from arriving match loads."""
