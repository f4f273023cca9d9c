"""Built-in queries. Each takes a session and a data directory of `<table>.parquet` inputs, and returns a DataFrame.

Queries never modify the data directory. Those that run a job or stream use a trial store in scratch space and
return the results read back from it. `sql/` contains reference SQL implementations of most queries.
"""
