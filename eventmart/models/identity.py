"""Identity resolution: group visitors (browsers) into persons through shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from eventmart.functions.events import is_event, is_granted, all_not_null, revenue
from eventmart.operators.components import connected_components
from eventmart.operators.joins import join_group_aggregates
from eventmart.runtime import materialize


def stitch_identities(hits: DataFrame) -> DataFrame:
    """Assign each visitor a ``person_id``, along with that person's visitor and account counts.

    The ``person_id`` is the smallest visitor id in the connected component.
    """
    id_pairs = (
        hits.filter(all_not_null("user_pseudo_id"))
        .select("user_pseudo_id", "user_id")
        .distinct()
    )
    id_pairs = materialize(id_pairs)
    accounts = _accounts(id_pairs.filter(all_not_null("user_id")))
    # Count each account only under its anchor visitor, so the counts can be summed per person.
    anchor_accounts = accounts.select(col("anchor").alias("user_pseudo_id"), "user_id")
    visitors = (
        anchor_accounts.unionByName(
            id_pairs.select("user_pseudo_id"), allowMissingColumns=True
        )
        .groupBy("user_pseudo_id")
        .agg(count("user_id").alias("accounts"))
    )
    labelled_visitors = materialize(_with_component(visitors, id_pairs, accounts))
    persons = labelled_visitors.groupBy("component").agg(
        F.min("user_pseudo_id").alias("person_id"),
        count("*").alias("person_visitors"),
        F.sum("accounts").alias("person_accounts"),
    )
    return join_group_aggregates(labelled_visitors, persons, "component").drop(
        "component", "accounts"
    )


def person_lifetime_value(mart: DataFrame, max_accounts: int = 5) -> DataFrame:
    """Aggregate purchases and revenue per purchasing person, linked by consented sign-ins only.

    A browser with more than ``max_accounts`` accounts is treated as a shared device and not linked.
    """
    consented_user_id = when(is_granted(), col("user_id")).alias("user_id")
    id_pairs = mart.filter(all_not_null("user_pseudo_id")).groupBy(
        "user_pseudo_id", consented_user_id
    )
    id_pairs = materialize(
        id_pairs.agg(
            F.min("event_date").alias("first_date"),
            count_if(is_event("purchase")).alias("purchases"),
            F.sum(revenue()).alias("revenue"),
        )
    )
    agg_exprs = [
        F.min("first_date").alias("first_date"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    ]
    visitors = materialize(
        id_pairs.groupBy("user_pseudo_id").agg(
            count("user_id").alias("accounts"), *agg_exprs
        )
    )
    linkable_visitors = visitors.filter(col("accounts").between(1, max_accounts))
    links = id_pairs.filter(all_not_null("user_id")).join(
        linkable_visitors, "user_pseudo_id", "semi"
    )
    by_person = _with_component(visitors, links, _accounts(links)).groupBy("component")
    return (
        by_person.agg(
            F.min("user_pseudo_id").alias("person_id"),
            count("*").alias("visitors"),
            *agg_exprs
        )
        .filter("purchases > 0")
        .drop("component")
    )


def _accounts(links: DataFrame) -> DataFrame:
    """Return each account with its ``anchor``, the smallest visitor id linked to it."""
    return materialize(
        links.groupBy("user_id").agg(
            F.min("user_pseudo_id").alias("anchor"), (count("*") > 1).alias("is_shared")
        )
    )


def _with_component(
    visitors: DataFrame, links: DataFrame, accounts: DataFrame
) -> DataFrame:
    # Most accounts have a single browser and add no edges, so exclude them from the iteration.
    edges = (
        links.join(accounts.filter("is_shared"), "user_id")
        .filter("user_pseudo_id != anchor")
        .select(col("anchor").alias("a"), col("user_pseudo_id").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "user_pseudo_id")
    labelled_visitors = visitors.join(components, "user_pseudo_id", "left")
    return labelled_visitors.withColumn(
        "component", coalesce("component", "user_pseudo_id")
    )
