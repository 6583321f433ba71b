"""Report jobs: each takes a session and the folder of raw feeds.

Each function reads the feeds it needs from ``source_dir`` and returns the
report as a lazy DataFrame; see the report's builder for what it computes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from procurelake.plans import (
    anomalies, build, collusion, competition, identity, models, network, people, prices, quality,
    records, rotation, sampling, spend)
from procurelake.sources.tables import RawFeeds, overwrite_table


def report(builder: Callable[[RawFeeds], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A report builder as a job over the feeds in a folder."""
    @wraps(builder)
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return builder(RawFeeds(spark, source_dir))
    return job


spend_by_institution = report(spend.spend_by_institution)
spend_by_sector_year = report(spend.spend_by_sector_year)
spend_by_item_class = report(spend.spend_by_item_class)
spend_pivot_by_year = report(spend.spend_pivot_by_year)
spend_rollup = report(spend.spend_rollup)
yoy_spend_growth = report(spend.yoy_spend_growth)
running_spend_by_institution = report(spend.running_spend_by_institution)
supplier_concentration = report(spend.supplier_concentration)
top_suppliers_by_award = report(spend.top_suppliers_by_award)
latest_act_version = report(spend.latest_act_version)
void_rate_by_institution = report(spend.void_rate_by_institution)
days_to_award = report(spend.days_to_award)
monthly_award_volume = report(spend.monthly_award_volume)
award_fill_rate = report(spend.award_fill_rate)
multi_award_lines = report(spend.multi_award_lines)
award_vs_estimate = report(spend.award_vs_estimate)
consortium_bid_share = report(spend.consortium_bid_share)
benford_award_amounts = report(spend.benford_award_amounts)
price_outliers_by_product = report(spend.price_outliers_by_product)
feed_row_counts = report(quality.feed_row_counts)
duplicate_rows_report = report(quality.duplicate_rows_report)
null_profile = report(quality.null_profile)
orphan_references = report(quality.orphan_references)
currency_token_audit = report(quality.currency_token_audit)
exchange_rate_anomalies = report(quality.exchange_rate_anomalies)
representative_dates_check = report(quality.representative_dates_check)
bids_after_close = report(quality.bids_after_close)
awards_to_ineligible_bids = report(quality.awards_to_ineligible_bids)
awards_without_bid_line = report(quality.awards_without_bid_line)
rescued_values_report = report(quality.rescued_values_report)
institution_name_variants = report(quality.institution_name_variants)
bids_per_line = report(competition.bids_per_line)
single_bid_tenders = report(competition.single_bid_tenders)
awards_not_lowest_bid = report(competition.awards_not_lowest_bid)
bid_price_dispersion = report(competition.bid_price_dispersion)
bid_rank_per_line = report(competition.bid_rank_per_line)
split_purchase_candidates = report(competition.split_purchase_candidates)
officials_workload = report(competition.officials_workload)
search_tender_text = report(competition.search_tender_text)
supplier_activity = report(competition.supplier_activity)
supplier_activity_span = report(competition.supplier_activity_span)
small_firm_participation = report(competition.small_firm_participation)
procurement_price_index = report(prices.procurement_price_index)
repair_exchange_rates = report(prices.repair_exchange_rates)
procurement_event_log = report(records.procurement_event_log)
publish_tender_records = report(records.publish_tender_records)
publish_pseudonymized_people = report(people.publish_pseudonymized_people)


def tender_milestone_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate milestone order: valid tenders go to ``tenders_clean``, invalid
    ones with their first violation to ``tenders_quarantine`` (the result)."""
    clean, bad = quality.split_clean_and_quarantine(RawFeeds(spark, source_dir))
    overwrite_table(clean, "tenders_clean", layer="silver")
    saved = overwrite_table(bad, "tenders_quarantine", layer="silver")
    return saved.select("nro_sicop", "violation")


def tender_officials_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (tender, official), flattened from the nested tenders."""
    return competition.tender_officials_flat(build.tenders_plan(RawFeeds(spark, source_dir)))


representative_entity_resolution = report(identity.representative_entity_resolution)
collusion_risk_score = report(collusion.collusion_risk_score)
bid_rotation_detection = report(rotation.bid_rotation_detection)
co_bidding_pairs = report(network.co_bidding_pairs)
shared_representatives = report(network.shared_representatives)
official_representative_conflict = report(network.official_representative_conflict)
consortium_components = report(network.consortium_components)
supplier_cobid_rank = report(network.supplier_cobid_rank)
cobid_similarity = report(network.cobid_similarity)
approx_distinct_bidders_by_institution = report(sampling.approx_distinct_bidders_by_institution)
approx_bid_price_quantiles = report(sampling.approx_bid_price_quantiles)
frequent_products = report(sampling.frequent_products)


def audit_sample_award_lines(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    """Seeded stratified 1% sample of award lines per institution."""
    return sampling.audit_sample_award_lines(RawFeeds(spark, source_dir), seed=seed)


award_winner_model = report(models.award_winner_model)
bid_price_model = report(models.bid_price_model)
price_anomaly_model = report(anomalies.price_anomaly_model)


def supplier_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight k-means segments of suppliers' standardized bidding profiles."""
    return models.supplier_segments(RawFeeds(spark, source_dir))
