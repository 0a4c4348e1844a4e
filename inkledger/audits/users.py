"""Audits of users and their email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from inkledger.functions.names import normalize_email
from inkledger.functions.values import all_not_null, empty_to_null, is_signed
from inkledger.operators.components import connected_components
from inkledger.operators.joins import flag_membership, lookup_join
from inkledger.schemas import USER
from inkledger.session import checkpoint


def classify_changes(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Return the merge action for each id and the columns an update would change. The load date is not compared."""
    data_columns = sorted(set(USER.names) - {"id", "dataloader"})
    incoming_users = (
        staged.filter(all_not_null("id"))
        .groupBy("id")
        .agg(count("*").alias("copies"), any_value(struct(*data_columns)).alias("new"))
    )
    action = (
        when(col("copies") > 1, "reject")
        .when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "keep")
        .when(col("new") != col("old"), "update")
        .otherwise("same")
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~col("new")[name].eqNullSafe(col("old")[name]), name)
            for name in data_columns
        )
    )
    return (
        incoming_users.join(
            users.select("id", struct(*data_columns).alias("old")), "id", "full"
        )
        .withColumn("action", action)
        .select(
            "id",
            "action",
            when(col("action") == "update", changed_columns).alias("changed_columns"),
        )
    )


def audit_export_list(export_emails: DataFrame, users: DataFrame) -> DataFrame:
    """Count the users that match each export list entry exactly, and those that differ only by case or whitespace."""
    normalized_email = normalize_email(col("email")).alias("normal_email")
    entries = (
        export_emails.filter(all_not_null("email"))
        .groupBy("email")
        .agg(count("*").alias("entries"), normalized_email)
    )
    exact_counts = users.groupBy("email").agg(count("*").alias("exact_users"))
    normalized_counts = users.groupBy(normalized_email).agg(
        count("*").alias("alike_users")
    )
    counts = lookup_join(
        entries.join(exact_counts, "email", "left"), normalized_counts, "normal_email"
    ).fillna(0)
    near_match_count = col("alike_users") - col("exact_users")
    status = (
        when(col("exact_users") > 1, "shared")
        .when(col("exact_users") == 1, "ok")
        .when(near_match_count > 0, "near_miss")
        .otherwise("unknown")
    )
    return counts.select(
        "email",
        "entries",
        "exact_users",
        near_match_count.alias("near_users"),
        status.alias("verdict"),
    )


def unexported_signings(feed: DataFrame, export_emails: DataFrame) -> DataFrame:
    """Return owner emails with no exact match in the export list, with counts of signed documents that no run archives.

    ``listed_as`` is an entry that differs only by case or whitespace, and was probably intended to match the owner.
    """
    normalized_email = normalize_email(col("owner")).alias("spelling")
    entries = export_emails.select(col("email").alias("owner")).distinct()
    unlisted_owners = (
        feed.filter(is_signed() & all_not_null("id", "owner"))
        .groupBy("owner")
        .agg(
            count_distinct("id").alias("document_count"),
            F.max("updated").alias("last_signed"),
            normalized_email,
        )
        .join(entries, "owner", "left_anti")
    )
    normalized_entries = entries.groupBy(normalized_email).agg(
        F.min("owner").alias("listed_as")
    )
    return lookup_join(unlisted_owners, normalized_entries, "spelling").drop("spelling")


def find_owner_mismatches(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Return signed documents' (user id, owner email) pairs that do not match the user table, classified by ``kind``."""
    pairs = (
        feed.filter(is_signed() & all_not_null("id", "user_id", "owner"))
        .groupBy("user_id", "owner")
        .agg(count_distinct("id").alias("document_count"))
    )
    stored_users = users.select("id", "email", lit(True)).toDF(
        "user_id", "stored_email", "known"
    )
    mismatches = lookup_join(pairs, stored_users, "user_id").filter(
        ~col("owner").eqNullSafe(col("stored_email"))
    )
    mismatch_type = (
        when(col("known").isNull(), "unknown_user")
        .when(
            normalize_email(col("owner")) == normalize_email(col("stored_email")),
            "spelling",
        )
        .when(col("taken"), "other_user")
        .otherwise("other_address")
    )
    flagged_mismatches = flag_membership(
        mismatches, "owner", users.select("email").distinct(), "taken"
    )
    return flagged_mismatches.select(
        "user_id",
        "owner",
        "stored_email",
        mismatch_type.alias("kind"),
        "document_count",
    )


def linked_accounts(user_emails: DataFrame) -> DataFrame:
    """Group ``user_id`` values that are linked, directly or transitively, by a shared normalized ``email``.

    Each user is linked only to the smallest user id for the address, so n users produce n edges rather than n^2.
    """
    address = empty_to_null(normalize_email(col("email"))).alias("address")
    pairs = checkpoint(
        user_emails.filter(all_not_null("user_id"))
        .distinct()
        .select("user_id", address)
    )
    min_user_ids = (
        pairs.filter(all_not_null("address"))
        .groupBy("address")
        .agg(F.min("user_id").alias("anchor"))
    )
    edges = (
        lookup_join(pairs, min_user_ids, "address", "inner")
        .select("user_id", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("user_id", "leader")

    # Attribute each address to its smallest user id so that it is counted once per group.
    address_counts = pairs.select("user_id", lit(0).alias("addresses")).union(
        min_user_ids.select("anchor", lit(1))
    )
    members = checkpoint(
        address_counts.groupBy("user_id")
        .agg(F.sum("addresses").alias("addresses"))
        .join(components, "user_id", "left")
        .withColumn("leader", coalesce("leader", "user_id"))
    )
    groups = members.groupBy("leader").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("addresses").alias("group_addresses"),
    )
    return lookup_join(members, groups, "leader", "inner").select(
        "user_id", "group_id", "group_users", "group_addresses"
    )
