"""Link accounts that share a current or historical email address."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.components import find_connected_components
from tillwork.operators.lookup import join_dimensions, materialize_unless_small
from tillwork.sources.scratch import materialize


def link_accounts(account_emails: DataFrame) -> DataFrame:
    """Group accounts, given as ``(source_user_id, email)`` rows, into connected components.

    Emails are matched after trimming spaces and lowercasing A-Z. Each account is linked only to the
    minimum account id for that email, so an email with n accounts yields n edges, not n squared.
    ``group_id`` is the group's minimum account id; an unlinked account is a group of one.
    """
    id_column = "source_user_id"
    normalized_email = F.translate(
        F.trim("email"), ascii_uppercase, ascii_lowercase
    ).alias("address")
    distinct_pairs = materialize(
        account_emails.dropna(subset=[id_column])
        .select(id_column, normalized_email)
        .distinct()
    )
    pairs_with_email = distinct_pairs.where(F.col("address") != "")
    shared_emails = (
        pairs_with_email.groupBy("address")
        .agg(F.min(id_column).alias("first_holder"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = join_dimensions(
        pairs_with_email,
        {"address": materialize_unless_small(shared_emails)},
        spread_by=id_column,
    )

    members = find_connected_components(edges, id_column, "first_holder").toDF(
        id_column, "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn(id_column, F.col("group_id"))
    linked = join_dimensions(
        members, {"group_id": group_sizes}, spread_by=id_column
    ).unionByName(roots)
    return (
        distinct_pairs.select(id_column)
        .distinct()
        .join(linked, id_column, "left")
        .withColumn("group_id", F.coalesce("group_id", id_column))
        .fillna({"group_size": 1})
    )
