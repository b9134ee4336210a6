"""Identity resolution: linked accounts and likely duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim, when

from starloom.functions.keys import fingerprint
from starloom.functions.text import has_at_sign
from starloom.model import DATE_OF_BIRTH, LOCATION, LOGIN
from starloom.operators.components import component_roots
from starloom.operators.messages import decode_user_records
from starloom.operators.similarity import find_similar_pairs
from starloom.operators.skew import find_hot_key_hashes, salted_join
from starloom.operators.star import StarReader, denormalize_profiles
from starloom.sources.folders import Scratch, stage


def user_contacts(messages_df: DataFrame) -> DataFrame:
    """Return each user's distinct phone numbers and emails as `kind` and `value`, normalized for matching."""
    normalized_email = when(has_at_sign("email"), lower(trim("email")))
    records_df = decode_user_records(messages_df, ["phone", "email"])
    contact_columns = [trim("phone").alias("phone"), normalized_email.alias("email")]
    return records_df.unpivot("user_id", contact_columns, "kind", "value").distinct()


def min_users_by_contact(contacts_df: DataFrame) -> DataFrame:
    """Return distinct (`user_id`, `leader`) pairs, where `leader` is the minimum user ID of a shared contact.

    A contact shared by n users produces n rows rather than one per pair of users.
    """
    non_empty_df = contacts_df.filter("value <> ''")
    id_bounds_df = non_empty_df.groupBy("value", "kind").agg(
        F.min("user_id").alias("leader"), F.max("user_id").alias("last")
    )
    shared_contacts_df = id_bounds_df.filter("leader < last").drop("last")
    return (
        salted_join(non_empty_df, shared_contacts_df, ["value", "kind"], "inner")
        .select("user_id", "leader")
        .distinct()
    )


def cluster_linked_accounts(messages_df: DataFrame) -> DataFrame:
    """Cluster users that are transitively linked by shared phone numbers or emails.

    Each user is returned with its cluster's ID (the minimum user ID in the cluster) and size.

    Only a user with multiple leaders (see `min_users_by_contact`) can connect groups, so connected components
    are computed on the smaller graph of leaders. Each user then inherits the cluster of its minimum leader.
    """
    contacts_df = stage(user_contacts(messages_df))
    with Scratch(messages_df.sparkSession) as scratch:
        leaders_df = scratch.stage(min_users_by_contact(contacts_df))
        min_leaders_df = leaders_df.groupBy("user_id").agg(
            F.min("leader").alias("node")
        )
        hot_user_hashes, hot_leader_hashes = find_hot_key_hashes(
            leaders_df, [["user_id"], ["leader"]]
        )
        edges_df = salted_join(
            leaders_df, min_leaders_df, ["user_id"], "inner", hot_user_hashes
        ).filter("leader > node")
        roots_df = component_roots(
            edges_df.selectExpr("leader AS high", "node AS low").distinct(), scratch
        )
        user_roots_df = salted_join(
            min_leaders_df, roots_df, ["node"], hot=hot_leader_hashes
        )
        members_df = stage(
            user_roots_df.selectExpr("user_id", "coalesce(root, node) AS cluster_id")
        )

    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    clustered_df = salted_join(members_df, cluster_sizes_df, ["cluster_id"], "inner")
    users_df = (
        contacts_df.select("user_id").distinct().join(clustered_df, "user_id", "left")
    )
    return users_df.selectExpr(
        "user_id",
        "coalesce(cluster_id, user_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def find_duplicate_accounts(warehouse: StarReader) -> DataFrame:
    """Find pairs of users with the same birth date and city whose usernames are within an edit distance of two."""
    profiles_df = denormalize_profiles(warehouse, [DATE_OF_BIRTH, LOCATION, LOGIN])
    users_df = profiles_df.dropna(subset=["dob", "country", "city", "username"])
    blocking_key = fingerprint(col("dob").cast("string"), "country", "city")
    accounts_df = users_df.select(
        "user_id", blocking_key, lower("username"), "dob"
    ).toDF("id", "block", "text", "dob")
    return find_similar_pairs(accounts_df, Scratch(users_df.sparkSession)).selectExpr(
        "least(id_a, id_b) AS user_id_a",
        "greatest(id_a, id_b) AS user_id_b",
        "dob_a AS dob",
        "edit_distance",
    )
