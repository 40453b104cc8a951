"""carebase: clinical-operations analytics on Spark.

The package turns raw extracts of a hospital database (relational records, JSON
document collections and a log of application calls) into validated tables,
reports, integrity audits and batch or streaming write workflows, all expressed
as DataFrame transformations so that Catalyst plans them and the cluster runs
them.

Layout:

* ``carebase.schema``      declared schemas and rules, as data
* ``carebase.sources``     readers for raw tables and writers for results
* ``carebase.functions``   column expressions (text canon, JSON documents)
* ``carebase.operators``   generic DataFrame operators (dedupe, upsert, ranking,
                           integrity checks, cascades, transactions)
* ``carebase.plans``       the named jobs: loads, reports, audits, workflows
* ``carebase.streaming``   Structured Streaming versions of the workflows
"""

__version__ = "0.1.0"
