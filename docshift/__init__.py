"""docshift: relational-to-document migration on Spark, with proof of correctness.

The library turns a parent table and its child table into one nested document
per parent, gates the input with ordered data-quality rules, upserts documents
by key, and reconciles source against target at full scale.  Every operation is
an ordinary DataFrame or Spark SQL plan; nothing but one-row reports reaches the
Spark driver.

Modules:

* ``docshift.functions`` - column expressions: text normalisation, UTC text,
  exact money, canonical JSON.
* ``docshift.sources`` - table scans with a schema contract, JDBC extraction,
  typed reads of exported documents, catalog drift checks.
* ``docshift.operators`` - data-quality rules and the gate, nesting, key
  alignment, mutations by key, change-log handling, fingerprints.
* ``docshift.plans`` - end-to-end plans: build, expected documents,
  reconciliation, snapshot runs, repair and rerun proofs.
* ``docshift.streaming`` - change-log streams that keep source tables and
  documents current.
* ``docshift.jobs`` - one function per named job, taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
