"""strata: a PySpark layered retail analytics engine.

Raw feed files land in folders; strata ingests them incrementally into
append-only bronze tables with lineage, types and validates them into silver
tables under named quality rules, rebuilds a star schema (customer, product and
calendar dimensions around an order-line sales fact) and answers reports over
named dimensions and measures.

Subpackages:

* ``strata.functions`` - column expressions (text-to-type conversion, keys).
* ``strata.operators`` - generic DataFrame operators (quality rules,
  latest-per-key, key lookups, measures, sketches).
* ``strata.sources``   - landing folder audits, CSV/JSON feed readers, table
  storage.
* ``strata.streaming`` - incremental file ingest and stream refinement.
* ``strata.plans``     - the retail model: silver, gold, reports, audits and
  the load jobs.
"""

__version__ = "0.1.0"
