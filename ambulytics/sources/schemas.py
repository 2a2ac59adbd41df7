"""Schemas of the warehouse tables.

``mrn`` is a patient ID, ``csn`` an encounter ID and PCP a primary care provider. Timestamps are in
local time, without a time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Schema of the landing table and of each record in the daily feed.
LANDING_SCHEMA = _build_schema(
    mrn=_STRING,
    csn=_STRING,
    prc_name=_STRING,
    department_name=_STRING,
    dept_specialty_name=_STRING,
    center_name=_STRING,
    enc_type_c=_STRING,
    enc_type_title=_STRING,
    age=_STRING,
    pcp_prov_id=_STRING,
    pcp_name=_STRING,
    pcp_type=_STRING,
    visit_provider_name=_STRING,
    visit_provider_type=_STRING,
    visit_prov_id=_STRING,
    bp_systolic=_STRING,
    bp_diastolic=_STRING,
    temperature=_STRING,
    pulse=_STRING,
    weight=_STRING,
    height=_STRING,
    respirations=_STRING,
    bmi=_STRING,
    appt_status=_STRING,
    days_to_appt=_STRING,
    appt_time=_TIMESTAMP,
    appt_length=_STRING,
    appt_made_date=_DATE,
    cancel_reason=_STRING,
    benefit_plan_id=_STRING,
    benefit_plan_name=_STRING,
    payor_id=_STRING,
    payor_name=_STRING,
    fin_class_c=_STRING,
    fin_class_name=_STRING,
    appt_conf_inst=_TIMESTAMP,
    cancel_reason_cmt=_STRING,
    appt_canc_dttm=_TIMESTAMP,
    data_import_date=_DATE,
    signin_dttm=_TIMESTAMP,
    begin_checkin_dttm=_TIMESTAMP,
    checkin_dttm=_TIMESTAMP,
    roomed_dttm=_TIMESTAMP,
    nurse_leave_dttm=_TIMESTAMP,
    phys_enter_dttm=_TIMESTAMP,
    visit_end_dttm=_TIMESTAMP,
    checkout_dttm=_TIMESTAMP,
    appt_conf_dttm=_TIMESTAMP,
    appt_arrival_dttm=_TIMESTAMP,
    enc_closed_yn=_STRING,
    enc_close_date=_TIMESTAMP,
)

TABLE_SCHEMAS = {
    "appointment": _build_schema(
        csn=_STRING,
        mrn=_STRING,
        appt_status=_STRING,
        dept_specialty_name=_STRING,
        department_name=_STRING,
        activity_name=_STRING,
        subdivision_name=_STRING,
        provider_specialty=_STRING,
        visit_prov_id=_STRING,
        visit_provider_name=_STRING,
        pcp_prov_id=_STRING,
        pcp_name=_STRING,
        days_to_appt=_STRING,
        appt_date=_DATE,
        appt_made_date=_DATE,
        month_start=_DATE,
        fiscal_yearmonth=_DATE,
        appt_time=_TIMESTAMP,
        fiscal_year=_INT,
        prc_name=_STRING,
        appt_length=_STRING,
        fin_class_name=_STRING,
        appt_canc_dttm=_TIMESTAMP,
        rescheduled_from_csn=_STRING,
    ),
    "appointment_raw": LANDING_SCHEMA,
    "appointment_feed": _build_schema(
        file_name=_STRING, drop_date=_DATE, line_no=_LONG, line_text=_STRING
    ),
    "charges": _build_schema(
        tx_id=_LONG,
        pat_enc_csn_id=_STRING,
        pat_id=_STRING,
        cpt_code=_STRING,
        proc_id=_LONG,
        orig_service_date=_DATE,
        post_date=_DATE,
        amount=DecimalType(12, 2),
    ),
    "order_activations": _build_schema(
        patient_name=_STRING,
        mrn=_STRING,
        pat_enc_csn_id=_STRING,
        auth_md_name=_STRING,
        auth_prov_id=_STRING,
        subdivision_name=_STRING,
        fiscal_period=_INT,
        fiscal_year=_INT,
        calendar_month_and_year=_STRING,
        smartset_id=_STRING,
        protocol_name=_STRING,
        order_date=_DATE,
        order_description=_STRING,
        order_type=_STRING,
    ),
    "patient": _build_schema(
        mrn=_STRING,
        pat_id=_STRING,
        patient_name=_STRING,
        birth_date=_DATE,
        merged_into_mrn=_STRING,
    ),
    "pcp_snapshot": _build_schema(
        pat_mrn_id=_STRING,
        cur_pcp_prov_id=_STRING,
        pcp_name=_STRING,
        pcp_status=_STRING,
        pcp_report_date=_DATE,
    ),
    "nurse_only": _build_schema(mrn=_STRING),
    "dim_provider": _build_schema(
        prov_id=_STRING,
        provider_name=_STRING,
        provider_type=_STRING,
        provider_specialty=_STRING,
        supervisor_prov_id=_STRING,
    ),
    "provider_slot": _build_schema(
        slot_id=_LONG,
        prov_id=_STRING,
        slot_start=_TIMESTAMP,
        slot_minutes=_INT,
        prc_name=_STRING,
    ),
    "dim_procedure": _build_schema(proc_id=_LONG, proc_name=_STRING),
    "dim_date": _build_schema(
        calendar_date=_DATE,
        isbusinessday=BooleanType(),
        month_start=_DATE,
        calendar_year=_INT,
        calendar_quarter_of_year=_INT,
        fiscal_year=_INT,
        fiscal_yearmonth=_DATE,
    ),
    "etl_file_log": _build_schema(
        import_date=_DATE, rows_inserted=_LONG, rows_updated=_LONG, file_name=_STRING
    ),
}
