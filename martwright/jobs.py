"""Registry of batch jobs by name. Each takes a session and a source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.fraud import identity, rings
from martwright.learning import loan_risk, returns, segments, spend
from martwright.loans import (
    audits,
    deferrals,
    deviations,
    document_reports,
    places,
    proposal_reports,
    prospects,
    referee_reports,
    referees,
    remarks,
    scans,
)
from martwright.plans import backfill, warehouse
from martwright.shop import customers, marts, quality, revenue, staging

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        warehouse.run_all_models,
        staging.stage_customers,
        staging.stage_orders,
        staging.stage_payments,
        marts.customers_mart,
        marts.orders_mart,
        quality.data_test_report,
        quality.unique_test_failures,
        quality.not_null_test_failures,
        quality.accepted_values_test_failures,
        quality.relationship_test_failures,
        quality.mart_column_catalog,
        revenue.payment_reconciliation,
        revenue.whole_dollar_loss,
        revenue.monthly_revenue_by_method,
        revenue.returns_by_payment_mix,
        revenue.approx_order_amount_quantiles,
        customers.customer_value_ranking,
        customers.customer_order_history,
        customers.customer_cohort_retention,
        customers.approx_active_customers,
        prospects.current_month_prospects,
        prospects.prospects_by_channel,
        places.latest_place_names,
        places.address_place_lookup,
        remarks.document_remarks_refresh,
        remarks.remarks_refresh_changes,
        remarks.remark_truncation_audit,
        scans.document_scan_refresh,
        scans.scan_snapshot_upsert,
        scans.stale_scan_proposals,
        scans.stale_scan_repair,
        deferrals.deferral_refresh,
        deferrals.deferral_full_rebuild,
        backfill.deferral_monthly_backfill,
        deviations.deviation_refresh,
        deviations.deviation_full_rebuild,
        deviations.deviation_severity_quarantine,
        referees.customer_reference_refresh,
        referees.referee_full_rebuild,
        referees.referee_fanout_forecast,
        referees.reference_serial_numbers,
        audits.loan_source_test_report,
        audits.carry_forward_counts,
        audits.vanishing_proposals,
        audits.lookup_match_audit,
        audits.approx_heavy_proposals,
        audits.approx_scan_column_profile,
        proposal_reports.proposal_summary,
        proposal_reports.enquiry_conversion_by_month,
        proposal_reports.open_holds_by_reason,
        proposal_reports.deviation_approver_summary,
        document_reports.document_checklist,
        document_reports.document_status_history,
        document_reports.scan_latest_remark,
        document_reports.verification_outcomes,
        referee_reports.referee_geography_totals,
        referee_reports.shared_referee_mobiles,
        rings.referee_rings,
        rings.fraud_link_distance,
        identity.referee_identity_resolution,
        returns.order_return_model,
        spend.customer_spend_forecast,
        segments.customer_segments,
        loan_risk.deviation_approval_model,
        loan_risk.document_verification_model,
    )
}
