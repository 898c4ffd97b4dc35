"""Ad load: how ad requests fall across placements, ad types, tiers and platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import AD_REQUESTED, WATCHED, platform, subscription_status


def ad_requests_by_placement(events: DataFrame) -> DataFrame:
    """Ad requests and distinct users reached per placement, ad type and tier."""
    return (
        events.where(F.col("event") == AD_REQUESTED)
        .groupBy(F.col("properties.ad_placement").alias("ad_placement"), F.col("properties.ad_type").alias("ad_type"),
                 subscription_status().alias("subscription_status"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("userId").alias("users"))
    )


def ads_per_view_by_tier(events: DataFrame) -> DataFrame:
    """Ad requests per watched event in each tier and platform: adRequests, views and adsPerView (null without
    views)."""
    return (
        events.where(F.col("event").isin(AD_REQUESTED, WATCHED))
        .groupBy(subscription_status().alias("subscription_status"), platform().alias("platform"))
        .agg(F.count_if(F.col("event") == AD_REQUESTED).alias("adRequests"),
             F.count_if(F.col("event") == WATCHED).alias("views"))
        .withColumn("adsPerView", F.try_divide("adRequests", "views").cast("double"))
    )


AD_REQUESTS_BY_PLACEMENT_SQL = """
SELECT properties.ad_placement AS ad_placement, properties.ad_type AS ad_type,
       context.traits.subscription_status AS subscription_status, count(*) AS requests,
       count(DISTINCT userId) AS users
FROM click_events WHERE event = 'Ad Requested' GROUP BY 1, 2, 3
"""

ADS_PER_VIEW_BY_TIER_SQL = """
SELECT context.traits.subscription_status AS subscription_status, context.traits.platform AS platform,
       count(*) FILTER (WHERE event = 'Ad Requested') AS adRequests,
       count(*) FILTER (WHERE event = 'Watched Video') AS views,
       CAST(count(*) FILTER (WHERE event = 'Ad Requested') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE event = 'Watched Video'), 0) AS adsPerView
FROM click_events WHERE event IN ('Ad Requested', 'Watched Video') GROUP BY 1, 2
"""
