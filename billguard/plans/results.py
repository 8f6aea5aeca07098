"""Typed result tables of the stored controls.

Each control appends its exception rows, stamped with one ``run_timestamp`` per
run, to a table with a fixed schema. Rows are cast to the schema; a column the
schema does not know is rejected.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DETAIL = "array<struct<event_id:string,provider_reference:string,market:string,amount:double>>"
_SUBS = "array<struct<product_name:string,status:string,start_date:timestamp,subscription_id:string>>"

RESULT_TABLE_DDL = {
    "duplicate_charges_detail": (
        "region string, user_id string, created_day date, invoice_day date, product_name string, plan_price double, "
        f"billed_amount double, charge_count bigint, charged_amount double, refund_count bigint, refunded_amount double, "
        f"event_ids array<string>, provider_references array<string>, details {_DETAIL}, run_timestamp timestamp"
    ),
    "duplicate_subscriptions": (
        f"region string, user_id string, subscription_count bigint, details {_SUBS}, run_timestamp timestamp"
    ),
    "unbilled_subscriptions": (
        "subscription_id string, user_id string, region string, status string, product_name string, plan_id bigint, "
        "plan_price double, plan_currency string, next_renewal_date timestamp, next_retry_date timestamp, "
        "last_charge_result string, last_charge_date timestamp, last_charge_reason string, run_timestamp timestamp"
    ),
    "overbilled_charges": (
        "transaction_id string, event_position int, event_type string, event_id string, user_id string, "
        "subscription_id string, region string, plan_price double, billed_amount double, revenue_amount double, "
        "currency string, created_at timestamp, refunded_transaction_id string, total_refunded double, "
        "run_timestamp timestamp"
    ),
    "addons_on_terminated_base": (
        "region string, user_id string, add_on_subscription_id string, add_on_channel string, "
        "add_on_product_type string, add_on_status string, base_subscription_id string, base_channel string, "
        "base_product_type string, base_status string, base_termination_code string, run_timestamp timestamp"
    ),
    "addons_without_base": (
        "subscription_id string, user_id string, region string, status string, channel string, product_name string, "
        "plan_id bigint, start_date timestamp, run_timestamp timestamp"
    ),
    "renewal_date_check": (
        "subscription_id string, user_id string, region string, payment_period string, "
        "number_of_periods_between_payments int, start_date timestamp, next_renewal_date timestamp, "
        "next_renewal_check double, run_timestamp timestamp"
    ),
    "partner_addon_refunds": (
        "transaction_id string, event_type string, event_id string, user_id string, subscription_id string, "
        "region string, plan_price double, billed_amount double, currency string, occurred_at timestamp, "
        "run_timestamp timestamp"
    ),
}


def result_schema(name: str) -> StructType:
    return StructType.fromDDL(RESULT_TABLE_DDL[name])
