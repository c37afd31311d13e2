"""Identity deduplication: one roster row per person, found through shared contacts.

The passes are sequential, not transitive: the email pass keeps the first row
(by position) of every email, then the phone pass keeps the first remaining row
of every non-null phone.  A row removed by email can no longer remove anyone by
phone.  Each pass is a keep-first window with a pre-shuffle group limit, so a
hot value (such as the missing email shared by everyone without a contact)
stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableclean.operators.dedup import ORDER_COL, dedup_non_null, first_per_key, latest_per_key
from tableclean.operators.join import enrich_left

EMAIL_NULLS_EQUAL = "equal"
EMAIL_NULLS_DISTINCT = "distinct"


def latest_contacts(responses: DataFrame, id_col: str = "fellow_id", phone_col: str = "phone_std",
                    email_col: str = "email", week_col: str = "week",
                    order_by: str = ORDER_COL) -> DataFrame:
    """Per person, the latest response that has a valid phone: its week, phone, email and position.

    Latest is the highest week, null weeks ranked lowest, then the lowest
    position.  The email comes from that same response even when it is null.
    """
    valid = responses.where(F.col(phone_col).isNotNull())
    best = latest_per_key(valid, [id_col], by=week_col, order_by=order_by)
    return best.select(id_col, week_col, phone_col, email_col, order_by)


def attach_contacts(roster: DataFrame, contacts: DataFrame, id_col: str = "fellow_id",
                    phone_col: str = "phone_std", email_col: str = "email") -> DataFrame:
    """Left-join each roster row to its person's latest contact (null id matches null id)."""
    return enrich_left(roster, contacts, id_col, [phone_col, email_col])


def email_pass(df: DataFrame, email_col: str = "email", email_nulls: str = EMAIL_NULLS_EQUAL,
               order_by: str = ORDER_COL) -> DataFrame:
    """Keep the first row per email, compared verbatim.

    With ``email_nulls='equal'`` all rows without an email count as one email
    (only the first stays); with ``'distinct'`` they never clash.
    """
    if email_nulls == EMAIL_NULLS_EQUAL:
        return first_per_key(df, [email_col], order_by)
    if email_nulls == EMAIL_NULLS_DISTINCT:
        return dedup_non_null(df, email_col, order_by)
    raise ValueError(f"email_nulls must be 'equal' or 'distinct', not {email_nulls!r}")


def phone_pass(df: DataFrame, phone_col: str = "phone_std", order_by: str = ORDER_COL) -> DataFrame:
    """Keep the first row per non-null phone; rows without a phone never clash."""
    return dedup_non_null(df, phone_col, order_by)


def dedup_identities(roster: DataFrame, responses: DataFrame, email_nulls: str = EMAIL_NULLS_EQUAL,
                     id_col: str = "fellow_id", order_by: str = ORDER_COL) -> DataFrame:
    """Final roster: attach latest contacts, then the email pass, then the phone pass."""
    joined = attach_contacts(roster, latest_contacts(responses, id_col=id_col, order_by=order_by),
                             id_col=id_col)
    return phone_pass(email_pass(joined, email_nulls=email_nulls, order_by=order_by),
                      order_by=order_by)


def _clash_targets(df: DataFrame, key: str, id_col: str, order_by: str, null_equal: bool) -> DataFrame:
    """Per key value, the position and id of its first row (pre-aggregated)."""
    src = df if null_equal else df.where(F.col(key).isNotNull())
    return (src.groupBy(key)
               .agg(F.min(order_by).alias("__first_pos"),
                    F.min_by(F.col(id_col), F.col(order_by)).alias("matched_fellow_id")))


def removals_of_pass(df: DataFrame, key: str, pass_name: str, id_col: str = "fellow_id",
                     order_by: str = ORDER_COL, null_equal: bool = True) -> DataFrame:
    """Rows a keep-first pass on ``key`` removes, each with the first row it clashed with."""
    targets = _clash_targets(df, key, id_col, order_by, null_equal).withColumnRenamed(key, "__key")
    cond = df[key].eqNullSafe(targets["__key"]) if null_equal else (df[key] == targets["__key"])
    joined = df.join(targets, cond, "inner").where(F.col(order_by) > F.col("__first_pos"))
    return joined.select(
        F.col(id_col).alias("fellow_id"), F.col(order_by).alias("src_row"),
        F.lit(pass_name).alias("pass"), F.col("matched_fellow_id"),
        ((F.lit(pass_name) == "email") & F.col(key).isNull()).alias("null_email"))


def identity_removals(joined: DataFrame, email_nulls: str = EMAIL_NULLS_EQUAL, id_col: str = "fellow_id",
                      order_by: str = ORDER_COL) -> DataFrame:
    """Every row the identity passes remove: pass, clashing earlier row, null-email flag.

    ``joined`` is the roster with contacts attached.
    """
    null_equal = email_nulls == EMAIL_NULLS_EQUAL
    by_email = removals_of_pass(joined, "email", "email", id_col, order_by, null_equal=null_equal)
    after_email = email_pass(joined, email_nulls=email_nulls, order_by=order_by)
    by_phone = removals_of_pass(after_email, "phone_std", "phone", id_col, order_by, null_equal=False)
    return by_email.unionByName(by_phone)
