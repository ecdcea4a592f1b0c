"""Readers and writers: input tables, landing files, API page replays and layer tables."""
