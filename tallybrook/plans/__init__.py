"""Jobs and reports, grouped by subject.

Each module contains up to three kinds of definitions:

* ``Job`` classes, which run on any input, output and checkpoint path;
* query functions taking ``(spark, data_dir)``, which run a job or report over the recorded tables
  in ``data_dir`` and return its result;
* ``*_SQL`` constants, which define a query's expected result in DuckDB SQL for use in tests.
"""
