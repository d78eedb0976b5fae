"""lakeforge: data-lake landing, analytics and audit jobs on Spark.

Subpackages: ``sources`` (readers), ``sinks`` (writers), ``functions``
(column-level rules), ``operators`` (DataFrame transformations), ``plans``
(multi-step audit, repair and table plans), ``streaming`` (file streams) and
``jobs`` (the jobs, one module per dataset).
"""
