"""vitrine: Spark jobs for a shoe shop's replicated order data.

Ingest the change log incrementally, fold it into current state, check and
reconcile it, publish a star schema, and answer sales, customer-segment and
delivery questions at any scale. ``vitrine.jobs`` holds ready-to-run jobs of
``(spark, raw_root)``; the modules under ``sources``, ``operators``,
``functions``, ``plans`` and ``streaming`` are the building blocks.
"""
