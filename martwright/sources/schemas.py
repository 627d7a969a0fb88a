"""Declared schemas of the source tables and snapshots. Misspelled names match the source system."""

Columns = dict[str, str]

# The published columns of each loan snapshot, following the key column ``propno``.
SNAPSHOT_COLUMNS: dict[str, Columns] = {
    "remark": {
        "notifaction_id": "decimal(38,6)",
        "reasoncode": "string",
        "doc_remarks": "string",
        "decision": "string",
        "userid": "string",
        "activity_code": "string",
        "reason_type": "string",
        "srno": "decimal(38,6)",
    },
    "scan": {
        "notification_id": "bigint",
        "doc_req_srno": "bigint",
        "current_stage_code": "string",
        "doc_code": "string",
        "doc_desc": "string",
        "doc_status": "string",
        "scan_yn": "string",
        "doc_date": "timestamp_ntz",
        "verfiy_status": "string",
        "verfiy_results": "string",
        "verfiy_remarks": "string",
        "pst_verfiy_status": "string",
        "pst_verfiy_results": "string",
        "pst_verfiy_remarks": "string",
        "pre_sanction_rcu_yn": "string",
        "pre_reroute_yn": "string",
        "pos_reroute_yn": "string",
        "verified_by": "string",
    },
    "deferral": {
        "sl_no": "int",
        "document_name": "string",
        "hold_reason": "string",
        "hold_percent": "decimal(18,2)",
        "hold_amount": "decimal(18,2)",
        "hold_release_status": "string",
        "hold_released_date": "timestamp_ntz",
        "update_on": "timestamp_ntz",
    },
    "deviation": {
        "activity_id": "int",
        "slno": "int",
        "deviation_flag": "string",
        "deviation_code": "string",
        "deviation": "string",
        "reason_code": "string",
        "reason": "string",
        "mitigant_status": "string",
        "deviation_level": "int",
        "apporved_by": "string",
        "deviation_status": "string",
        "appr_reason": "string",
        "app_remarks": "string",
        "update_by": "string",
        "updated_on": "timestamp_ntz",
        "approval_userid": "string",
        "approval_designation": "string",
    },
    "referee": {
        "ref_type": "string",
        "slno": "bigint",
        "ref_name": "string",
        "relation": "string",
        "address1": "string",
        "address2": "string",
        "address3": "string",
        "landmark": "string",
        "state": "string",
        "city": "string",
        "taluk": "string",
        "town": "string",
        "pincode": "string",
        "contact1": "string",
        "contact2": "string",
        "mobile1": "string",
        "email": "string",
        "email2": "string",
        "update_on": "timestamp_ntz",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


TABLE_COLUMNS: dict[str, Columns] = {
    "raw_customers": {"id": "bigint", "first_name": "string", "last_name": "string"},
    "raw_orders": {
        "id": "bigint",
        "user_id": "bigint",
        "order_date": "date",
        "status": "string",
    },
    "raw_payments": {
        "id": "bigint",
        "order_id": "bigint",
        "payment_method": "string",
        "amount": "int",
    },
    "proposal_feeds": {
        "feed": "string",
        "propno": "string",
        "enquiry_completed_date": "timestamp_ntz",
        "source_from": "string",
    },
    "document_scans": {
        "sz_application_no": "string",
        "i_notification_id": "bigint",
        "i_doc_req_srno": "bigint",
        "sz_current_stage_code": "string",
        "sz_doc_code": "string",
        "sz_doc_desc": "string",
        "sz_doc_status": "string",
        "c_scan_yn": "string",
        "dt_doc_date": "timestamp_ntz",
        "sz_verfiy_status": "string",
        "sz_verfiy_results": "string",
        "sz_verfiy_remarks": "string",
        "sz_pst_verfiy_status": "string",
        "sz_pst_verfiy_results": "string",
        "sz_pst_verfiy_remarks": "string",
        "c_pre_sanction_rcu_yn": "string",
        "c_pre_reroute_yn": "string",
        "c_pos_reroute_yn": "string",
        "sz_verified_by": "string",
    },
    "document_remarks": {
        "sz_application_no": "string",
        "i_notification_id": "bigint",
        "i_srno": "bigint",
        "sz_reasoncode": "string",
        "sz_doc_remarks": "string",
        "sz_rcudec": "string",
        "sz_userid": "string",
        "sz_activity_code": "string",
        "sz_reason_type": "string",
    },
    "hold_payments": {
        "szloanapplnno": "string",
        "isrno": "int",
        "szdoccode": "string",
        "szreasoncode": "string",
        "iholdpercent": "decimal(18,2)",
        "fholdamount": "decimal(18,2)",
        "creleasedyn": "string",
        "dtreleased": "timestamp_ntz",
    },
    "deviations": {
        "sz_application_no": "string",
        "i_deviation_srno": "int",
        "sz_severity": "string",
        "c_status": "string",
        "c_user_specified_yn": "string",
        "sz_user_deviation_code": "string",
        "sz_reason_code": "string",
        "c_mitigant_met_status": "string",
        "sz_remarks_auth": "string",
        "sz_approval_userid": "string",
        "sz_userid": "string",
    },
    "bureau_references": {
        "sz_application_no": "string",
        "sz_ref_type": "string",
        "i_srl_no": "int",
        "sz_first_name": "string",
        "sz_middle_name": "string",
        "sz_last_name": "string",
        "sz_relationship": "string",
        "i_address_sr_no": "bigint",
    },
    "address_details": {
        "i_address_sr_no": "bigint",
        "sz_address_1": "string",
        "sz_address_2": "string",
        "sz_landmark": "string",
        "sz_state": "string",
        "sz_city": "string",
        "sz_talukcode": "string",
        "sz_towncode": "string",
        "sz_postal_code": "string",
        "sz_land_line_no": "string",
        "i_mobileno": "bigint",
        "sz_email": "string",
    },
    "masters": {
        "master": "string",
        "code": "string",
        "description": "string",
        "type_code": "string",
        "system_name": "string",
        "state_code": "string",
        "taluk_code": "string",
        "emp_no": "double",
        "changed_at": "timestamp_ntz",
    },
    "prior_snapshots": {
        "snapshot_name": "string",
        "propno": "string",
        **{
            name: f"struct<{to_ddl(columns)}>"
            for name, columns in SNAPSHOT_COLUMNS.items()
        },
    },
}

_LOCATION_COLUMNS = ("state_code", "code", "description", "changed_at")

# The warehouse tables unioned into each stacked table, with their columns. A source may instead
# store them separately, prefixed with the first (discriminator) column: feed_list, master_city.
STACKED_PARTS = {
    "proposal_feeds": {
        "list": ("propno",),
        "enquiry": ("propno", "enquiry_completed_date"),
        "bureau_enquiry": ("propno", "enquiry_completed_date"),
        "details": ("propno", "source_from"),
        "bureau_details": ("propno", "source_from"),
    },
    "masters": {
        "reason": ("code", "description", "type_code"),
        "condition": ("code", "description", "system_name", "type_code"),
        "deviation": ("code", "description"),
        "user": ("code", "description"),
        "employee": ("emp_no", "description"),
        "city": _LOCATION_COLUMNS,
        "taluk": _LOCATION_COLUMNS,
        "town": (*_LOCATION_COLUMNS, "taluk_code"),
    },
}


def part_table_name(stacked_table: str, part: str) -> str:
    """Return the table name used when a source stores part of a stacked table separately."""
    discriminator_col = next(iter(TABLE_COLUMNS[stacked_table]))
    return f"{discriminator_col.removesuffix('_name')}_{part}"


DECLARED_COLUMNS: dict[str, Columns] = {
    **TABLE_COLUMNS,
    **{
        part_table_name(stacked, part): {
            name: TABLE_COLUMNS[stacked][name] for name in names
        }
        for stacked, parts in STACKED_PARTS.items()
        for part, names in parts.items()
    },
    **{
        part_table_name("prior_snapshots", name): {"propno": "string", **columns}
        for name, columns in SNAPSHOT_COLUMNS.items()
    },
    "applicant_references": {
        name: TABLE_COLUMNS["bureau_references"][name]
        for name in ("sz_application_no", "sz_ref_type", "i_srl_no")
    },
}
