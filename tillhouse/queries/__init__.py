"""Predefined jobs and reports over a data directory.

Every public function in this package takes ``(spark, data_dir)`` and returns a DataFrame. The
directory holds the input tables defined in ``sources.inputs``. Jobs that write tables use a new
temporary directory and return the data read back from it; use ``plans`` or ``streaming`` to choose
the output directory.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the
equivalent DuckDB query. It serves as a concise, exact specification, and the tests compare the two.
"""
