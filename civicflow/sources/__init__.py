"""Readers and writers: intake tables, delivered files, the RAW zone, the
document store snapshots and the published warehouse tables."""
