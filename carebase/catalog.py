"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from carebase.plans import (approx, audits, care_gaps, histories, layout, loads, patient_tables, replay, reports, research,
                            workflows)
from carebase.streaming import jobs as streams
from carebase.streaming import stored_totals

JOBS = {
    # loads
    "load_departments": loads.load_departments,
    "load_doctors": loads.load_doctors,
    "load_patients": loads.load_patients,
    "load_appointments": loads.load_appointments,
    "load_billing": loads.load_billing,
    "load_clinical_notes": loads.load_clinical_notes,
    "load_treatment_records": loads.load_treatment_records,
    "load_lab_results": loads.load_lab_results,
    "load_collection_catalog": loads.load_collection_catalog,
    "build_clinical_store": loads.build_clinical_store,
    # reports
    "patient_timeline": reports.patient_timeline,
    "recent_appointments": reports.recent_appointments,
    "upcoming_appointments": reports.upcoming_appointments,
    "department_performance": reports.department_performance,
    "top_departments": reports.top_departments,
    "doctor_workload": reports.doctor_workload,
    "department_monthly_revenue": reports.department_monthly_revenue,
    "monthly_trend": reports.monthly_trend,
    "double_booked_slots": reports.double_booked_slots,
    "delete_guard": reports.delete_guard,
    "patient_profile": reports.patient_profile,
    "top_patients_by_billing": reports.top_patients_by_billing,
    "outstanding_bills_by_insurer": reports.outstanding_bills_by_insurer,
    "find_patients_by_name": reports.find_patients_by_name,
    "volume_check": reports.volume_check,
    "document_store_summary": reports.document_store_summary,
    "follow_up_queue": reports.follow_up_queue,
    "lab_risk_summary": reports.lab_risk_summary,
    "abnormal_labs": reports.abnormal_labs,
    "lab_status_breakdown": reports.lab_status_breakdown,
    "patient_recent_notes": reports.patient_recent_notes,
    "patient_recent_labs": reports.patient_recent_labs,
    "heart_rate_stats": reports.heart_rate_stats,
    "multi_medication": reports.multi_medication,
    "medication_frequency": reports.medication_frequency,
    "documents_by_flag": reports.documents_by_flag,
    "note_details": reports.note_details,
    "note_fields": reports.note_fields,
    "lab_values_long": reports.lab_values_long,
    "unbilled_visits": care_gaps.unbilled_visits,
    "overdue_follow_ups": care_gaps.overdue_follow_ups,
    "lab_value_changes": care_gaps.lab_value_changes,
    "duplicate_prescriptions": care_gaps.duplicate_prescriptions,
    "export_patient_records": care_gaps.export_patient_records,
    "care_episodes": histories.care_episodes,
    "document_history": histories.document_history,
    "document_structure": histories.document_structure,
    "research_extract": research.research_extract,
    # audits
    "check_primary_keys": audits.check_primary_keys,
    "check_unique_values": audits.check_unique_values,
    "check_required_columns": audits.check_required_columns,
    "check_enum_domains": audits.check_enum_domains,
    "check_text_lengths": audits.check_text_lengths,
    "check_non_negative": audits.check_non_negative,
    "check_document_objects": audits.check_document_objects,
    "check_foreign_keys": audits.check_foreign_keys,
    "check_birth_dates": audits.check_birth_dates,
    "check_bill_eligibility": audits.check_bill_eligibility,
    "check_note_subjective": audits.check_note_subjective,
    "check_lab_status": audits.check_lab_status,
    "integrity_audit": audits.integrity_audit,
    # workflows
    "book_appointments": workflows.book_appointments,
    "complete_visits": workflows.complete_visits,
    "save_clinical_notes": workflows.save_clinical_notes,
    "save_lab_results": workflows.save_lab_results,
    "patch_clinical_notes": workflows.patch_clinical_notes,
    "register_patients": workflows.register_patients,
    "transaction_outcomes": workflows.transaction_outcomes,
    "replay_savepoints": workflows.replay_savepoints,
    "register_and_book": workflows.register_and_book,
    "purge_patients": workflows.purge_patients,
    "rekey_patients": workflows.rekey_patients,
    "apply_call_log": replay.apply_call_log,
    # layouts and dashboards
    "write_clustered_tables": layout.write_clustered_tables,
    "write_interleaved_visits": layout.write_interleaved_visits,
    "write_patient_tables": patient_tables.write_patient_tables,
    "patient_360_profiles": layout.patient_360_profiles,
    "approx_department_performance": approx.approx_department_performance,
    "approx_heart_rate_percentiles": approx.approx_heart_rate_percentiles,
    "approx_patients_by_month": approx.approx_patients_by_month,
    # streams
    "refresh_department_totals": stored_totals.refresh_department_totals,
    "stream_book_appointments": streams.stream_book_appointments,
    "stream_complete_visits": streams.stream_complete_visits,
    "stream_document_saves": streams.stream_document_saves,
    "stream_monthly_trend": streams.stream_monthly_trend,
    "stream_load_clinical_notes": streams.stream_load_clinical_notes,
    "call_activity_by_hour": streams.call_activity_by_hour,
    "stream_apply_call_log": streams.stream_apply_call_log,
}
