"""forumkit: batch and streaming analytics over a question-and-answer forum's data export.

The library turns the export's users, comments, posts XML lines, keyed text files and
temperature readings into typed DataFrames and answers the forum team's recurring questions:
per-user activity, comment-length statistics, location and state counts, user/comment joins in
several physical layouts, hot-word selection through a Bloom filter, an encyclopedia link index,
top-k reports, global and grouped orderings, partitioned output and incremental table merges.

Every operator is a plain function from DataFrames to a DataFrame built from Spark's built-in
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.  ``forumkit.plans`` binds the operators to a folder of export tables.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "session"]
