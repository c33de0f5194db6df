"""Jobs: one function per published query, taking (spark, tables_dir) and returning a DataFrame.

Each job reads the shop tables it needs from ``tables_dir`` under their declared schemas and
runs the operators. Where a query's result can also be stated in plain SQL, the SQL sits
beside the job as a constant named ``<QUERY>_SQL`` and the tests compare the two.
"""
