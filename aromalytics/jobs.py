"""Registry of runnable jobs and a command line to run one.

Every job is a function of ``(spark, data_dir)`` returning a DataFrame; see
``python -m aromalytics --help``.
"""

from __future__ import annotations

from .plans import catalog, demand, market, model, scraping, social, streams

JOBS = {
    "category_market_summary": market.category_market_summary,
    "trend_category_view": market.trend_category_view,
    "category_satisfaction": market.category_satisfaction,
    "category_rating_vs_demand": market.category_rating_vs_demand,
    "oud_brand_leaders": market.oud_brand_leaders,
    "top_rated_oud": market.top_rated_oud,
    "top_growth_keywords": market.top_growth_keywords,
    "product_demand": market.product_demand,
    "product_category_trends": market.product_category_trends,
    "keyword_product_matches": market.keyword_product_matches,
    "success_rate_by_category": market.success_rate_by_category,
    "rating_votes_correlation": market.rating_votes_correlation,
    "brand_category_mix": market.brand_category_mix,
    "catalog_ingest": catalog.catalog_ingest,
    "list_products_page": catalog.list_products_page,
    "product_detail": catalog.product_detail,
    "trend_detail": catalog.trend_detail,
    "list_trends_json": catalog.list_trends_json,
    "catalog_cleanup": catalog.catalog_cleanup,
    "catalog_quality_report": catalog.catalog_quality_report,
    "brand_name_variants": catalog.brand_name_variants,
    "product_duplicate_clusters": catalog.product_duplicate_clusters,
    "heading_catalog_match": catalog.heading_catalog_match,
    "high_sentiment_extract": social.high_sentiment_extract,
    "sentiment_log_dedupe": social.sentiment_log_dedupe,
    "brand_sentiment_summary": social.brand_sentiment_summary,
    "daily_brand_mentions": social.daily_brand_mentions,
    "brand_sentiment_weekly_change": social.brand_sentiment_weekly_change,
    "brand_reach": social.brand_reach,
    "monthly_top_brands": social.monthly_top_brands,
    "user_pseudonymisation": social.user_pseudonymisation,
    "demographic_summary": social.demographic_summary,
    "sentiment_by_demographic": social.sentiment_by_demographic,
    "brand_sentiment_vs_rating": social.brand_sentiment_vs_rating,
    "sentiment_rating_correlation": social.sentiment_rating_correlation,
    "trend_keyword_validation": market.trend_keyword_validation,
    "mention_heavy_hitters_approx": social.mention_heavy_hitters_approx,
    "brand_reach_approx": social.brand_reach_approx,
    "sentiment_quantiles_approx": social.sentiment_quantiles_approx,
    "success_features": model.success_features,
    "success_model_evaluation": model.success_model_evaluation,
    "success_feature_importance": model.success_feature_importance,
    "success_batch_scoring": model.success_batch_scoring,
    "success_analysis_export": model.success_analysis_export,
    "regional_keyword_demand": market.regional_keyword_demand,
    "keyword_category_coverage": market.keyword_category_coverage,
    "brand_platform_share": social.brand_platform_share,
    "sentiment_language_mix": social.sentiment_language_mix,
    "category_sentiment_summary": social.category_sentiment_summary,
    "product_rating_trend": scraping.product_rating_trend,
    "page_ingest_stream": streams.page_ingest_stream,
    "sentiment_stream_ingest": streams.sentiment_stream_ingest,
    "sentiment_stream_daily": streams.sentiment_stream_daily,
    "rating_refresh_stream": streams.rating_refresh_stream,
    "page_rating_extract": scraping.page_rating_extract,
    "page_layout_breakage": scraping.page_layout_breakage,
    "page_fetch_outcomes": scraping.page_fetch_outcomes,
    "latest_successful_pages": scraping.latest_successful_pages,
    "observation_validation": scraping.observation_validation,
    "rating_refresh": scraping.rating_refresh,
    "product_rating_history": scraping.product_rating_history,
    "stale_products": scraping.stale_products,
    "regional_demand_growth": demand.regional_demand_growth,
    "trend_features_build": demand.trend_features_build,
    "price_elasticity": demand.price_elasticity,
    "competitor_price_position": demand.competitor_price_position,
    "category_shift_by_year": demand.category_shift_by_year,
    "observation_scale_drift": demand.observation_scale_drift,
    "accord_social_sentiment": social.accord_social_sentiment,
    "analytics_database_setup": catalog.analytics_database_setup,
    "daily_market_refresh": scraping.daily_market_refresh,
    "success_price_drivers": model.success_price_drivers,
    "success_model_upgrade": model.success_model_upgrade,
    "influencer_ranking": social.influencer_ranking,
    "demographic_publication": social.demographic_publication,
    "brand_scorecard": social.brand_scorecard,
    "keyword_seasonality": demand.keyword_seasonality,
    "demand_forecast": demand.demand_forecast,
    "catalog_page_index": catalog.catalog_page_index,
    "product_alternatives": catalog.product_alternatives,
    "oud_product_clusters": catalog.oud_product_clusters,
}
