"""larchmere: property-sale leaderboards, housing profiles and regression, and
object-detection post-processing, written as Spark DataFrame and Structured
Streaming jobs.

Every operator is a plain function from DataFrame (or Column) to DataFrame (or
Column), so jobs chain with ``DataFrame.transform`` and stay declarative; Catalyst
chooses the physical plan.
"""

__version__ = "0.1.0"
