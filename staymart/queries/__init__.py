"""Entry points for every model, load, job and report: ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` holds the input tables and is never modified. Queries that write use a fresh
warehouse in the session's scratch space, so they are safe for exploration and dry runs of a job.
Production runs call ``staymart.jobs`` with a persistent warehouse directory.

Each module's ``*_sql`` counterpart defines the same results in DuckDB SQL, and the tests compare the two.
"""
