"""Built-in queries. Each takes a SparkSession and an input table directory and returns a DataFrame.

Queries that wrap a whole job run it in a new temporary workspace and return its stored output.
To persist the outputs, call the job in :mod:`gridledger.plans` with your own workspace.
"""
