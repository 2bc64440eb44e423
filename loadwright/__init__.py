"""loadwright: table loading, validation and load auditing as Spark DataFrame operators.

Every operator is a plain function from DataFrames to DataFrames. Nothing is
collected to the driver except small control values (marks, counters, column
definitions), so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
