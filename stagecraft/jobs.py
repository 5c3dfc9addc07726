"""Named batch jobs over a folder of Parquet tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, source_dir)`` and returns a DataFrame; jobs that load tables write
them under the shared checkpoint folder first and return the written result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import fx, reports, sales, sales_star, venues, warehouse

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "asset-dimension": warehouse.asset_dimension_job,
    "asset-dimension-collated": warehouse.collated_asset_dimension_job,
    "date-dimension": warehouse.date_dimension_job,
    "market-fact": warehouse.market_fact_job,
    "market-fact-collated": warehouse.collated_market_fact_job,
    "activity-fact": warehouse.activity_fact_job,
    "news-fact": warehouse.news_fact_job,
    "fx-fact": warehouse.fx_fact_job,
    "fx-fact-append": warehouse.fx_fact_append_job,
    "staging-load-loss": warehouse.load_loss_job,
    "fx-quote-validation": fx.quote_validation_job,
    "fx-quote-date-key": fx.quote_date_key_job,
    "fx-daily-fact": fx.daily_fact_from_feed_job,
    "fx-daily-summary": fx.daily_quote_summary_job,
    "fx-daily-close": fx.daily_close_job,
    "sales-quarantine": sales.quarantine_job,
    "sales-totals-check": sales.totals_check_job,
    "sales-country-month-totals": sales.country_month_totals_job,
    "sales-order-keys": sales.order_keys_job,
    "sales-max-length-profile": sales.max_length_profile_job,
    "sales-approx-profile": sales.approx_profile_job,
    "sales-star": sales_star.sales_star_job,
    "sales-order-conflicts": sales.order_conflicts_job,
    "market-volume-by-calendar": reports.volume_by_calendar_job,
    "market-prices-in-reais": reports.prices_in_reais_job,
    "asset-monthly-overview": reports.monthly_overview_job,
    "asset-price-sources": reports.price_sources_job,
    "active-assets": reports.active_assets_job,
    "venue-places": venues.typed_places_job,
    "venue-document-structure": venues.document_structure_job,
    "venue-agenda": venues.agenda_job,
    "venue-export-profile": venues.export_profile_job,
    "venue-events-enrich": venues.enrich_job,
    "venue-documents-distinct": venues.distinct_documents_job,
}
