"""Ready-to-run jobs: each takes a session and the folder holding the tables
and returns its result as a DataFrame.  Reference SQL kept beside a job states
the same result for DuckDB over the same tables, as a check of the job.
"""
