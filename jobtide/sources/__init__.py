"""Readers and writers: landed exports, raw payloads, curated snapshots and logs."""
