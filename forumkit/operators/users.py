"""User profile operators: typing, current versions, location and state counts, reputation
top-k and last-access years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window, functions as F

from forumkit.functions import HISTORICAL_STATE_CODES, dump_instant, state_label, strict_int
from forumkit.functions.states import NULL_OR_EMPTY, UNKNOWN


def typed_users(users: DataFrame) -> DataFrame:
    """Reputation as INT and both dates as TIMESTAMP_NTZ; absent or unparsable values null."""
    return users.select(
        "id", strict_int("reputation").alias("reputation"),
        dump_instant("creation_date").alias("creation_date"), "display_name",
        dump_instant("last_access_date").alias("last_access_date"), "website_url", "location",
        "about_me", "views", "up_votes", "down_votes", "account_id")


def version_order(users: DataFrame, id_col: str = "id") -> list:
    """Ordering of a user's rows, greatest wins: valid last_access_date (invalid lowest), then
    views, then the remaining columns in table order, nulls lowest."""
    rest = [c for c in users.columns if c not in (id_col, "views")]
    return [dump_instant("last_access_date").alias("_valid_access"), F.col("views")] + \
        [F.col(c) for c in rest]


def latest_user_versions(users: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per user id: its current version, all columns unchanged.

    A single grouped ``max`` over a struct of the ordering keys, which together are every
    column but the id, so each row is carried once; the partial aggregate runs before the
    shuffle, so repeated ids collapse map-side.
    """
    cols = users.columns
    best = users.groupBy(id_col).agg(F.max(F.struct(*version_order(users, id_col))).alias("_best"))
    return best.select(*[F.col(id_col) if c == id_col else F.col("_best." + c).alias(c)
                         for c in cols])


def users_per_location(users: DataFrame) -> DataFrame:
    """Rows per exact location text; null and empty locations dropped, nothing trimmed."""
    return (users.where(F.col("location").isNotNull() & (F.col("location") != ""))
            .groupBy("location").agg(F.count(F.lit(1)).alias("user_count")))


def users_per_state(users: DataFrame, codes=HISTORICAL_STATE_CODES) -> DataFrame:
    """Rows per state label (first code token, 'Unknown' or 'NullOrEmpty').

    The default code list is the historical one (SF in place of SD, no DC); pass
    ``CORRECTED_STATE_CODES`` for the USPS list."""
    return (users.select(state_label("location", codes).alias("state"))
            .groupBy("state").agg(F.count(F.lit(1)).alias("user_count")))


def state_labels(codes=HISTORICAL_STATE_CODES) -> list[str]:
    return list(codes) + [UNKNOWN, NULL_OR_EMPTY]


def observe_state_counters(users: DataFrame, codes=HISTORICAL_STATE_CODES,
                           name: str = "state_counters") -> tuple[DataFrame, Observation]:
    """Attach the state counts to ``users`` as metrics of whatever pass runs over it next.

    Returns the observed DataFrame and the ``Observation`` whose ``get`` holds one count per
    label once an action has completed; no shuffle and no second read are needed.
    """
    observation = Observation(name)
    label = state_label("location", codes)
    metrics = [F.count_if(label == F.lit(s)).alias(s) for s in state_labels(codes)]
    return users.observe(observation, *metrics), observation


def valid_reputations(users: DataFrame) -> DataFrame:
    return (users.select("id", strict_int("reputation").alias("reputation"))
            .where(F.col("reputation").isNotNull()))


def top_k_reputations(users: DataFrame, k: int = 10) -> DataFrame:
    """The k greatest distinct valid reputation values, ordered ascending."""
    top = (valid_reputations(users).select("reputation").distinct()
           .orderBy(F.col("reputation").desc()).limit(k))
    return top.orderBy("reputation")


def top_reputation_users(users: DataFrame, k: int = 10) -> DataFrame:
    """Users whose greatest valid reputation has dense rank k or better, with that rank.

    The k top values form a table of at most k rows, so joining it to the per-user maxima is a
    broadcast of a bounded side.
    """
    per_user = valid_reputations(users).groupBy("id").agg(F.max("reputation").alias("reputation"))
    top_values = (per_user.select("reputation").distinct()
                  .orderBy(F.col("reputation").desc()).limit(k))
    ranked = top_values.select(
        "reputation",
        F.dense_rank().over(_single_window_desc("reputation")).cast("int").alias("value_rank"))
    return per_user.join(F.broadcast(ranked), "reputation").select("id", "reputation", "value_rank")


def _single_window_desc(col: str):
    # Applied only to a table of at most k rows.
    return Window.orderBy(F.col(col).desc())


def access_year_user_counts(users: DataFrame) -> DataFrame:
    """Distinct users per calendar year of their current version's last access."""
    versions = latest_user_versions(users)
    return (versions.select(F.year(dump_instant("last_access_date")).alias("year"))
            .where(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("user_count")))


def conversion_failures(users: DataFrame) -> list:
    """Aggregates counting values present in the export that failed conversion."""
    def failed(raw, typed):
        return F.count_if(F.col(raw).isNotNull() & typed.isNull())
    return [failed("reputation", strict_int("reputation")).alias("bad_reputation"),
            failed("creation_date", dump_instant("creation_date")).alias("bad_creation_date"),
            failed("last_access_date", dump_instant("last_access_date")).alias("bad_last_access_date")]


def comments_per_user(comments: DataFrame) -> DataFrame:
    """``user_id, n``: comment rows per non-null author id, every copy counted."""
    return (comments.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n")))
