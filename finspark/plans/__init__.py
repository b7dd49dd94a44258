"""Named jobs, one module per domain.

Every job is a function ``job(spark, data_dir, ...) -> DataFrame`` that
reads the landed tables of ``data_dir`` with their declared schemas and
returns a lazily planned DataFrame.  Jobs that must persist something
(feature tables, models, loads) write under the shared checkpoint folder
or a path given as an argument.
"""
