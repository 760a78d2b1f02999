"""Comment enrichment from a replicated users table, with a size check before replicating.

The users side is one version per id.  When its measured size is within the broadcast budget it
is sent whole to every task and the comments are never reshuffled; beyond the budget the same
join runs as a shuffle join, where adaptive execution splits hot authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.operators.joins import prefixed
from forumkit.operators.users import latest_user_versions
from forumkit.session import reliable_checkpoint

DEFAULT_BROADCAST_BUDGET = 256 * 1024 * 1024
# Session setting that overrides the budget, in bytes.
BUDGET_CONF = "forumkit.lookup.broadcastBudgetBytes"


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of the rows of ``df`` as Spark would hold them: string octets plus 8 per field."""
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
             if f.dataType.simpleString() == "string" else F.lit(0) for f in df.schema.fields]
    per_row = sum(sizes, F.lit(8 * len(df.schema.fields)))
    total = df.agg(F.coalesce(F.sum(per_row), F.lit(0)).alias("b")).first()["b"]
    return int(total)


def author_lookup(spark: SparkSession, comments: DataFrame, users: DataFrame,
                  keep_unknown: bool = False, budget_bytes: int | None = None) -> DataFrame:
    """Each comment with a non-null user_id, its columns prefixed ``c_``, followed by its
    author's current version prefixed ``u_``.  ``keep_unknown`` keeps comments whose author has
    no profile, with null user columns."""
    if budget_bytes is None:
        budget_bytes = int(spark.conf.get(BUDGET_CONF, str(DEFAULT_BROADCAST_BUDGET)))
    versions = reliable_checkpoint(spark, latest_user_versions(users))
    u = prefixed(versions, "u_")
    if estimated_bytes(versions) <= budget_bytes:
        u = F.broadcast(u)
    c = prefixed(comments.where(F.col("user_id").isNotNull()), "c_")
    how = "left" if keep_unknown else "inner"
    return c.join(u, c["c_user_id"] == u["u_id"], how).select(*c.columns, *u.columns)
