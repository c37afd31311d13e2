"""Jobs on people across runs and tables: whose response is it, and what changed since the last run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.phone import standardize_phone
from tableclean.functions.text import strip_space
from tableclean.operators.dedup import distinct_positions
from tableclean.plans.sqltext import phone_sql, strip_sql
from tableclean.sources import tables

# The id that the survey form fills in before the fellow types theirs.
PLACEHOLDER_ID = "FEL000000000"


def _sole_owners(contacts: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that only one fellow uses, with that fellow (pre-aggregated, two ids a value)."""
    ids = (contacts.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.min("fellow_id").alias("first"), F.max("fellow_id").alias("last")))
    return ids.where(F.col("first") == F.col("last")).select(F.col(key).alias("value"), F.col("first").alias("owner"))


def _look_up(rows: DataFrame, key: Column, owners: DataFrame, name: str) -> DataFrame:
    """Add the owner of each row's ``key`` as ``name``; rows without a key are spread over the tasks."""
    spread = F.coalesce(key, F.concat(F.lit("\0"), F.col("src_row").cast("string")))
    found = owners.select(F.col("value").alias("_value"), F.col("owner").alias(name))
    return rows.withColumn("_key", spread).join(found, F.col("_key") == F.col("_value"), "left").drop("_key", "_value")


def recover_fellow_ids_df(survey_raw: DataFrame, roster_raw: DataFrame) -> DataFrame:
    """Responses without a roster id, with the fellow they belong to and the rule that found them.

    The rules, in order: the id once trimmed and upper-cased; an email, then a phone, that only one
    fellow uses in responses under their own id. Rows that no rule places stay, unmatched.
    """
    email = F.lower(strip_space("email"))
    rows = distinct_positions(survey_raw).select(
        "src_row", "fellow_id", F.when(email.contains("@"), email).alias("_email"),
        standardize_phone("phone_number").alias("_phone"))
    known = roster_raw.where(F.col("fellow_id").isNotNull()).select(
        F.col("fellow_id").alias("value"), F.col("fellow_id").alias("owner")).distinct()
    fellows = known.where(F.col("owner") != PLACEHOLDER_ID)
    own_id = F.when(F.col("fellow_id") != PLACEHOLDER_ID, F.col("fellow_id"))
    checked = _look_up(rows, own_id, fellows, "_known")
    contacts = checked.where(F.col("_known").isNotNull())
    lost = checked.where(F.col("_known").isNull())
    typed = F.upper(strip_space("fellow_id"))
    lost = _look_up(lost, F.when(typed != PLACEHOLDER_ID, typed), fellows, "_by_id")
    lost = _look_up(lost, F.col("_email"), _sole_owners(contacts, "_email"), "_by_email")
    lost = _look_up(lost, F.col("_phone"), _sole_owners(contacts, "_phone"), "_by_phone")
    return lost.select(
        "src_row", "fellow_id", F.coalesce("_by_id", "_by_email", "_by_phone").alias("matched_fellow_id"),
        F.when(F.col("_by_id").isNotNull(), "id").when(F.col("_by_email").isNotNull(), "email")
        .when(F.col("_by_phone").isNotNull(), "phone").alias("matched_by"))


def recover_fellow_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return recover_fellow_ids_df(tables.survey(spark, base_dir), tables.roster(spark, base_dir))


def roster_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fellows that only one of two final rosters has, or whose phone or email differs.

    Both rosters go through one grouping by id, where null equals null.
    """
    both = (old.select("fellow_id", "phone_std", "email", F.lit(False).alias("_new"))
            .unionByName(new.select("fellow_id", "phone_std", "email", F.lit(True).alias("_new"))))
    aggs = {f"{side}_{c}": F.max(F.when(F.col("_new") == is_new, F.col(c)))
            for c in ("phone_std", "email") for side, is_new in (("old", False), ("new", True))}
    sides = both.groupBy("fellow_id").agg(
        F.bool_or(~F.col("_new")).alias("_in_old"), F.bool_or("_new").alias("_in_new"),
        *[a.alias(name) for name, a in aggs.items()])
    same = (F.col("old_phone_std").eqNullSafe(F.col("new_phone_std"))
            & F.col("old_email").eqNullSafe(F.col("new_email")))
    change = F.when(~F.col("_in_old"), "added").when(~F.col("_in_new"), "removed").when(~same, "contact")
    return sides.withColumn("change", change).where("change IS NOT NULL").select("fellow_id", "change", *aggs)


# Plain-SQL statement of the recovered ids, over the raw tables as views.
RECOVER_FELLOW_IDS_SQL = f"""
WITH fellows AS (SELECT DISTINCT fellow_id FROM fellows_cohort WHERE fellow_id <> '{PLACEHOLDER_ID}'),
r AS (SELECT DISTINCT ON (src_row) src_row, fellow_id, {phone_sql("phone_number")} AS phone,
             lower({strip_sql("email")}) AS email
      FROM reflection_survey),
c AS (SELECT * FROM r WHERE fellow_id IN (FROM fellows)),
e AS (SELECT email, min(fellow_id) AS id FROM c WHERE email LIKE '%@%' GROUP BY email
      HAVING count(DISTINCT fellow_id) = 1),
p AS (SELECT phone, min(fellow_id) AS id FROM c WHERE phone IS NOT NULL GROUP BY phone
      HAVING count(DISTINCT fellow_id) = 1)
SELECT src_row, r.fellow_id, coalesce(f.fellow_id, e.id, p.id) AS matched_fellow_id,
       CASE WHEN f.fellow_id IS NOT NULL THEN 'id' WHEN e.id IS NOT NULL THEN 'email'
            WHEN p.id IS NOT NULL THEN 'phone' END AS matched_by
FROM r LEFT JOIN fellows f ON f.fellow_id = upper({strip_sql("r.fellow_id")})
LEFT JOIN e ON e.email = r.email LEFT JOIN p ON p.phone = r.phone
WHERE r.fellow_id IS NULL OR r.fellow_id NOT IN (FROM fellows)
"""
