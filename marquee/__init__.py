"""Marquee: a PySpark engine that turns live-event listing feeds into a star schema.

The package is a set of lazy ``DataFrame -> DataFrame`` operators plus a few
jobs that write layered tables (bronze, silver, gold):

* ``sources``    -- reading input tables, landing files and API page replays;
                    writing and reading layer tables.
* ``functions``  -- column expressions shared by many operators (business keys,
                    name normalisation, JSON section access).
* ``operators``  -- the transformations: API events to landing records, landing
                    records to silver tables and snapshots, dimensions, the
                    calendar, the fact, audits and analytics.
* ``plans``      -- end-to-end queries and jobs taking ``(spark, root)``, where
                    ``root`` is the folder holding the input Parquet tables.
* ``streaming``  -- Structured Streaming versions of the ingestion steps.
"""

__all__ = ["session"]
