"""flatload: nested records to checked, loaded and reconciled relational tables on Spark.

Modules by role: ``spec`` (table specs), ``sources`` and ``sinks`` (reading
and writing), ``operators`` and ``functions`` (DataFrame and Column
transformations), ``plans`` (end-to-end batch jobs), ``streaming``
(Structured Streaming jobs) and ``queries`` (ready-to-run queries over a
folder of tables).
"""
