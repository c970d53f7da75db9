"""Composed pipelines: feed cleaning (``feeds``), dimension and fact building (``model``),
chart views (``views``), the Parquet warehouse and its loads (``warehouse``), jobs over a folder
of tables (``jobs``) and reference SQL used by the tests (``reference_sql``)."""
