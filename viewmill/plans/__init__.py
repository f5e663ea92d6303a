"""Jobs and reports, organised by subject area.

Each subject area has DataFrame transformation modules and a ``queries`` module, whose functions
take ``(spark, data_dir)`` and run the transformations on the tables in that directory.
Daily jobs also have a ``steps`` module of such functions for inspecting a step in isolation.
A ``.sql`` file named after a query defines its expected result in DuckDB SQL for the tests.
"""
