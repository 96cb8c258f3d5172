"""Identity resolution for people with multiple lead ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from leadlake.functions.parsing import is_digits
from leadlake.operators.cleaning import trim_and_drop_missing
from leadlake.operators.components import find_connected_components
from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys
from leadlake.session import checkpoint_reliably


def build_identity_clusters(messages: DataFrame) -> DataFrame:
    """Cluster leads that are transitively linked by shared conversation numbers.

    A conversation number is a digits-only channel. Linking each of its leads to its minimum lead
    id gives the same connected components as linking every pair.
    """
    conversation_leads = checkpoint_reliably(
        trim_and_drop_missing(messages, "lead_id")
        .filter(is_digits(col("channel")))
        .select("channel", "lead_id")
        .distinct()
    )
    min_lead_ids = conversation_leads.groupBy("channel").agg(
        F.min("lead_id").alias("smallest")
    )
    roots = find_connected_components(
        lookup_join(conversation_leads, min_lead_ids, "channel"), "lead_id", "smallest"
    )
    clustered = (
        conversation_leads.select("lead_id")
        .distinct()
        .join(roots.toDF("lead_id", "root"), "lead_id", "left")
        .select("lead_id", coalesce("root", "lead_id").alias("cluster_id"))
    )
    non_root_counts = roots.groupBy(col("root").alias("cluster_id")).count()
    return lookup_join(
        clustered, non_root_counts, "cluster_id", "left", find_hot_keys(roots, "root")
    ).select("lead_id", "cluster_id", (zeroifnull("count") + 1).alias("cluster_size"))
