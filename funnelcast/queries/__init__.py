"""Built-in queries. Each takes a SparkSession and a directory of the standard tables, and returns a DataFrame.

Queries that wrap a full job run it from empty state in a scratch workspace and return its output. To persist
the results, call the job directly with your own paths. Scratch workspace files are deleted when the application
exits, but ``scratch_*`` schemas remain in a persistent catalog until they are dropped.
"""
