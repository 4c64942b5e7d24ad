"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # One row per order line version; `report_date` identifies the daily load that wrote it.
    "order_lines": struct_of(
        line_id=LONG,
        order_no=TEXT,
        sku=TEXT,
        order_date=DATE,
        shipped_date=DATE,
        cancellation_date=DATE,
        report_date=DATE,
        line_status=TEXT,
        b_gmv=MONEY,
        sku_type=TEXT,
        allocation_mode=TEXT,
        utm_source=TEXT,
        payment_mode=TEXT,
        allocated_vendor_code=LONG,
        allocated_vendor_name=TEXT,
    ),
    # Maps each vendor to the email of its operations owner, the single point of contact ("spoc").
    "vendor_accounts": struct_of(vendor_code=LONG, ops_spoc_email=TEXT),
    # Operations owners included in reports, with their display names.
    "ops_owners": struct_of(ops_spoc_email=TEXT, spoc=TEXT),
    # Daily snapshots of the SKUs on clearance.
    "liquidation": struct_of(sku=TEXT, report_date=DATE),
    # Order lines with revenue (`tax_excl_incl_ship_cod`), cost (`total_cp_actual`) and freight.
    "margin_lines": struct_of(
        line_id=LONG,
        order_no=TEXT,
        sku=TEXT,
        order_date=DATE,
        booked_device=TEXT,
        order_quantity=LONG,
        order_tax=MONEY,
        coupoun_discount=MONEY,
        total=MONEY,
        sku_type=TEXT,
        brand=TEXT,
        leaf_category=TEXT,
        category=TEXT,
        c1_category=TEXT,
        payment_mode=TEXT,
        line_status=TEXT,
        city=TEXT,
        utm_source=TEXT,
        utm_campaign=TEXT,
        utm_medium=TEXT,
        shipping_charge=MONEY,
        cod_charge=MONEY,
        bulk_discount=MONEY,
        pincode=TEXT,
        allocated_vendor_code=LONG,
        warehouse_code=TEXT,
        order_check_gstin=TEXT,
        b_gmv=MONEY,
        tax_excl_incl_ship_cod=MONEY,
        total_cp_actual=MONEY,
        user_aon=LONG,
        return_flag=INT,
        freight_total=MONEY,
    ),
    # Per-unit dimensions (cm) and weight (kg).
    "sku_dimensions": struct_of(
        sku=TEXT, length=DOUBLE, breadth=DOUBLE, height=DOUBLE, weight=DOUBLE
    ),
    # Maps each order to the ID of the ad click it is attributed to.
    "order_clicks": struct_of(order_no=TEXT, gclid=TEXT, order_booked_date=TIMESTAMP),
    # Stored additive models, one row per term.
    "margin_model": struct_of(
        term_id=LONG,
        model_name=TEXT,
        feature=TEXT,
        feature_value=TEXT,
        coefficient=DOUBLE,
    ),
    # Adjustments uploaded to the ad platform by earlier runs; `adjustment_time` identifies the run.
    "adjustment_log": struct_of(
        click_id=TEXT,
        conversion_name=TEXT,
        conversion_time=TEXT,
        adjustment_time=TEXT,
        adjustmenttype=TEXT,
        adjusted_value=LONG,
        adjusted_value_currency=TEXT,
    ),
    # One exported JSON file per row.
    "chat_exports": struct_of(export_id=LONG, exported_at=TIMESTAMP, body=TEXT),
}
