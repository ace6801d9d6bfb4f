"""caresheet: clinic CRM reporting on Apache Spark.

The package turns landed copies of a clinic's CRM tables (patients, paid care
plans, outpatient appointments, staff assignments, sponsored-care records,
feedback and therapy sessions, plus a lead spreadsheet and landed lead-API
responses) into the clinic's operational reports and spreadsheet-ready exports.

Layout:

* ``sources``   -- declared table schemas, readers, versioned publishing targets
* ``functions`` -- ``Column -> Column`` building blocks (dates, casts, labels, cells)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (lookups, dedupe, ...)
* ``plans``     -- the reports and analyses, each a job of ``(spark, source_dir)``
* ``streaming`` -- Structured Streaming jobs over the same feeds
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
