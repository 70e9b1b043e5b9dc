"""Page models: traffic metrics and purchase probability per page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from eventmart.functions.events import (
    engagement_millis,
    is_event,
    is_granted,
    page,
    all_not_null,
)
from eventmart.operators.absorption import compute_absorption_probabilities
from eventmart.operators.timeline import RunningAggregate, with_running_aggregates
from eventmart.runtime import materialize
from eventmart.schema import SESSION_KEY


def page_performance(mart: DataFrame) -> DataFrame:
    """Aggregate consented views, visitors, entrances, exits and engagement per viewed page."""
    is_page_view = is_event("page_view")
    view_sort_key = when(
        is_page_view, struct("event_timestamp", "event_bundle_sequence_id")
    )
    hits = mart.filter(is_granted() & all_not_null("page_location"))
    session_pages = materialize(
        hits.groupBy(*SESSION_KEY[::-1], page().alias("page")).agg(
            count_if(is_page_view).alias("views"),
            F.sum(engagement_millis()).alias("millis"),
            F.min(view_sort_key).alias("first_view"),
            F.max(view_sort_key).alias("last_view"),
        )
    )
    page_metrics = session_pages.groupBy("page").agg(
        F.sum("views").alias("views"),
        count_distinct(when(col("views") > 0, col("user_pseudo_id"))).alias("visitors"),
        (F.sum("millis") / 1000).alias("engagement_sec"),
    )
    entrance_exit_pages = array(
        min_by("page", "first_view"), max_by("page", "last_view")
    )
    entrance_exit_counts = (
        session_pages.filter(all_not_null(*SESSION_KEY, "first_view"))
        .groupBy(*SESSION_KEY[::-1])
        .agg(entrance_exit_pages.alias("ends"))
        .select(posexplode("ends").alias("side", "page"))
        .groupBy("page")
        .agg(
            expr("count_if(side = 0) AS entrances"), expr("count_if(side = 1) AS exits")
        )
    )
    report = (
        page_metrics.filter("views > 0")
        .join(entrance_exit_counts, "page", "left")
        .fillna(0)
    )
    return report.select(
        "page", "views", "visitors", "entrances", "exits", "engagement_sec"
    )


def page_transitions(mart: DataFrame) -> DataFrame:
    """Count transitions from each page to the next page or to the end of the session's path.

    A path is truncated at the session's first purchase, which counts as a conversion.
    """
    is_purchase = is_event("purchase")
    hits = mart.filter(
        col("event_name").isin("page_view", "purchase")
        & (is_purchase | all_not_null("page_location"))
        & all_not_null(*SESSION_KEY, "event_timestamp")
    ).withColumns({"is_purchase": is_purchase, "page": when(~is_purchase, page())})
    order_by = ("event_timestamp", "is_purchase", "event_bundle_sequence_id")
    path_views = with_running_aggregates(
        hits.select(*SESSION_KEY, *order_by, "page"),
        SESSION_KEY,
        order_by,
        {
            "has_bought": RunningAggregate(F.max, col("is_purchase")),
            "next": RunningAggregate(F.min, struct(*order_by, "page"), after=True),
        },
    ).filter("NOT is_purchase AND has_bought IS NOT TRUE")
    by_transition = path_views.groupBy(
        col("page").alias("state"), col("next.page").alias("next_state")
    )
    return by_transition.agg(
        count("*").alias("weight"), count_if("next.is_purchase").alias("won")
    )


def page_purchase_chance(mart: DataFrame) -> DataFrame:
    """Compute each page's eventual purchase probability using an absorbing Markov chain."""
    probabilities = compute_absorption_probabilities(page_transitions(mart))
    return probabilities.toDF("page", "views", "purchase_chance")
