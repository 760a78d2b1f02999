"""Users-with-comments joins, each mode planned so that a hot author cannot stall one task.

All joins match ``users.id = comments.user_id``; comments with a null user_id take no part, not
even as unmatched rows.  Output columns are the user columns prefixed ``u_`` and the comment
columns prefixed ``c_``; a missing side is all null.

Plan shapes, chosen for skew (one author may write a third of all comments):

* inner: one shuffle join.  Adaptive execution splits an oversized comment partition and
  replicates the matching user rows (or broadcasts users when they are small).
* right outer (comments preserved): comments on the streamed left side of a left outer join,
  which adaptive execution can split in the same way.
* full outer: the right outer join above plus the users that no comment names.
* left outer: the inner join plus the users that no comment names.
* symmetric anti: comments whose id names no user plus users that no comment names.
  Unmatched users are an anti join against the *distinct* commenting ids, which partial
  aggregation shrinks map-side; unmatched comments are an anti join with comments on the
  splittable side.  A single full outer join could not be split at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

JOIN_MODES = ("inner", "leftouter", "rightouter", "fullouter", "anti")


def normalize_mode(mode: str) -> str:
    """Case-insensitive mode name; unknown modes raise ``ValueError``."""
    m = mode.lower().replace("_", "").replace(" ", "")
    aliases = {"left": "leftouter", "right": "rightouter", "full": "fullouter",
               "outer": "fullouter", "symmetricanti": "anti"}
    m = aliases.get(m, m)
    if m not in JOIN_MODES:
        raise ValueError(f"unknown join mode {mode!r}; expected one of {', '.join(JOIN_MODES)}")
    return m


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _null_side(df: DataFrame, prefix: str) -> list:
    return [F.lit(None).cast(f.dataType).alias(prefix + f.name) for f in df.schema.fields]


def _users_first(users: DataFrame, comments: DataFrame) -> list[str]:
    return ["u_" + c for c in users.columns] + ["c_" + c for c in comments.columns]


def _inner(u: DataFrame, c: DataFrame, order: list[str]) -> DataFrame:
    return u.join(c, u["u_id"] == c["c_user_id"], "inner").select(*order)


def _users_unmatched(u: DataFrame, c: DataFrame, comments: DataFrame, order: list[str]) -> DataFrame:
    ids = c.select("c_user_id").distinct()
    lonely = u.join(ids, u["u_id"] == ids["c_user_id"], "left_anti")
    return lonely.select(*u.columns, *_null_side(comments, "c_")).select(*order)


def _comments_unmatched(u: DataFrame, c: DataFrame, users: DataFrame, order: list[str]) -> DataFrame:
    # No distinct on the user ids: an anti join only tests existence, and a shuffle read
    # straight under the join lets adaptive execution split a hot author's partition.
    ids = u.select("u_id")
    orphans = c.join(ids, c["c_user_id"] == ids["u_id"], "left_anti")
    return orphans.select(*_null_side(users, "u_"), *c.columns).select(*order)


def user_comment_join(users: DataFrame, comments: DataFrame, mode: str = "inner") -> DataFrame:
    """Join users with their comments in one of the modes ``inner``, ``leftouter``,
    ``rightouter``, ``fullouter`` or ``anti`` (the unmatched rows of both sides only).

    In every mode the comments are shuffled once; only the much smaller users side and the
    distinct commenting ids move twice.
    """
    mode = normalize_mode(mode)
    comments = comments.where(F.col("user_id").isNotNull())
    u, c = prefixed(users, "u_"), prefixed(comments, "c_")
    order = _users_first(users, comments)
    if mode == "inner":
        return _inner(u, c, order)
    if mode == "rightouter":
        return c.join(u, c["c_user_id"] == u["u_id"], "left").select(*order)
    if mode == "leftouter":
        return _inner(u, c, order).unionByName(_users_unmatched(u, c, comments, order))
    if mode == "anti":
        return (_users_unmatched(u, c, comments, order)
                .unionByName(_comments_unmatched(u, c, users, order)))
    # Matched pairs and orphan comments from one left join with comments streamed (so a hot
    # author's partition can be split), then the users no comment names.
    comments_kept = c.join(u, c["c_user_id"] == u["u_id"], "left").select(*order)
    return comments_kept.unionByName(_users_unmatched(u, c, comments, order))


def users_without_comments(users: DataFrame, comments: DataFrame) -> DataFrame:
    """User rows (copies kept) whose id no comment's user_id equals."""
    ids = comments.where(F.col("user_id").isNotNull()) \
        .select(F.col("user_id").alias("_cid")).distinct()
    return users.join(ids, users["id"] == ids["_cid"], "left_anti")


def comments_without_known_user(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Comment rows (copies kept) whose non-null user_id names no user."""
    ids = users.select(F.col("id").alias("_uid"))
    return (comments.where(F.col("user_id").isNotNull())
            .join(ids, F.col("user_id") == ids["_uid"], "left_anti"))
