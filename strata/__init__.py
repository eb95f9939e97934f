"""strata: a Spark-native multi-tenant engagement pipeline.

Raw CSV profile exports are loaded into an all-string raw (bronze) table,
typed and upserted into a clean (silver) users table keyed by ``user_id``,
and published as three gold tables: tenant metrics, daily user snapshots
and content metrics.  Governed reads filter rows by tenant and mask health
columns according to the reader's role.

Every job is a DataFrame plan; Catalyst and AQE choose the physical
strategy.  Subpackages:

* ``functions``  column-level conversions and derivations
* ``operators``  reusable table operators: dedup, merge, change feeds
* ``sources``    CSV landing area, table layout and copies
* ``plans``      the silver, gold, governance and audit jobs
* ``streaming``  micro-batch upserts and change logs
"""

__all__ = ["schemas"]
