"""cardscope: commercial-card portfolio analytics on Apache Spark.

The package turns three raw tables of a card programme (card transactions,
customer accounts and marketing campaign contacts) into processed feature
tables, portfolio reports, dashboard views, RFM segments and churn models.

Layout:

* ``functions`` - column expressions (rounding, division, fixed bands,
  calendar fields, RFM code map) that stay inside Spark's code generation.
* ``sources`` - declared schemas, source readers, extracts, CSV and JDBC
  connectors, schema checks and a versioned table store.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: processed
  tables, campaign metrics, reports, profiles, dashboard views, exact
  distributed ranks and quantiles, RFM and data-quality reports.
* ``churn`` - churn features, stratified split, scaling, MLlib training,
  evaluation and the saved model bundle.
* ``plans`` - jobs that read the source tables from a folder and wire the
  operators together; each takes ``(spark, source_dir, ...)``.
* ``streaming`` - Structured Streaming jobs that keep rollups current as
  rows arrive.
"""

__version__ = "0.1.1"
