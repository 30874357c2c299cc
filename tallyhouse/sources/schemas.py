"""Schemas for the input and ERP tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.numbers import MONEY

ID = COUNT = LongType()
INT = IntegerType()
REAL = DoubleType()
TEXT = StringType()
DAY = DateType()
FLAG = BooleanType()

# TOTAL holds sums of amounts or quantities; GRAND_TOTAL holds sums of amount * quantity.
TOTAL = DecimalType(20, 2)
GRAND_TOTAL = DecimalType(30, 2)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Merge ``base_schemas`` into one schema, adding or overriding fields from ``column_types``."""
    base_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [StructField(*column) for column in (base_types | column_types).items()]
    )


LINE_NO = columns(line_no=ID)

SALES_FIELDS = columns(
    order_id=ID,
    purchase_date=TEXT,
    customer_id=ID,
    customer_gender=TEXT,
    customer_age=INT,
    product_name=TEXT,
    product_category=TEXT,
    product_price=MONEY,
    quantity=INT,
    order_total=MONEY,
    payment_method=TEXT,
    shipping_region=TEXT,
)

WINE_FIELDS = columns(
    fixed_acidity=REAL,
    volatile_acidity=REAL,
    citric_acid=REAL,
    residual_sugar=REAL,
    chlorides=REAL,
    free_sulfur_dioxide=REAL,
    total_sulfur_dioxide=REAL,
    density=REAL,
    ph=REAL,
    sulphates=REAL,
    alcohol=REAL,
    quality=INT,
)

# Fields that follow the vendor or customer name in an order file.
ORDER_FIELDS = columns(
    product_name=TEXT, quantity=TEXT, unit_price=TEXT, total_price=TEXT, order_date=TEXT
)

EMPLOYEE_FIELDS = columns(
    name=TEXT, email=TEXT, phone=TEXT, job_title=TEXT, department=TEXT
)

CATALOGUE_FIELDS = columns(
    name=TEXT,
    category=TEXT,
    list_price=MONEY,
    available=TEXT,
    description=TEXT,
    type=TEXT,
)

# Deduplication key for loaded files: feed, base name and content checksum.
DELIVERED_FILE = columns(feed=TEXT, base_name=TEXT, content_id=TEXT)

TABLE_SCHEMAS = {
    "shop_orders": columns(LINE_NO, columns(received_on=DAY), SALES_FIELDS),
    "wine_samples": columns(LINE_NO, WINE_FIELDS),
    "purchase_feed": columns(LINE_NO, columns(vendor_name=TEXT), ORDER_FIELDS),
    "sales_feed": columns(LINE_NO, columns(customer_name=TEXT), ORDER_FIELDS),
    "inbox_lines": columns(LINE_NO, feed=TEXT, file_name=TEXT, body=TEXT),
    "inbox_files": columns(file_id=ID, feed=TEXT, file_name=TEXT, content=TEXT),
    "erp_products": columns(
        product_id=ID,
        name=TEXT,
        category=TEXT,
        list_price=MONEY,
        available=FLAG,
        description=TEXT,
    ),
    "erp_partners": columns(
        partner_id=ID, name=TEXT, customer_rank=INT, supplier_rank=INT
    ),
    "erp_purchase_orders": columns(
        order_id=ID, order_name=TEXT, partner_id=ID, order_date=DAY, state=TEXT
    ),
    "erp_order_lines": columns(
        line_id=ID,
        order_id=ID,
        product_id=ID,
        description=TEXT,
        quantity=MONEY,
        unit_price=MONEY,
        uom_id=ID,
    ),
    "erp_receipts": columns(receipt_id=ID, origin=TEXT, state=TEXT),
    "erp_receipt_lines": columns(
        move_id=ID, receipt_id=ID, product_id=ID, qty_done=MONEY
    ),
    "erp_vendor_bills": columns(
        bill_id=ID,
        origin=TEXT,
        partner_id=ID,
        invoice_date=DAY,
        due_date=DAY,
        amount_untaxed=DecimalType(14, 2),
        state=TEXT,
    ),
    "erp_sales_orders": columns(order_id=ID, partner_id=ID, order_date=DAY, state=TEXT),
    "erp_sales_order_lines": columns(
        line_id=ID,
        order_id=ID,
        product_id=ID,
        description=TEXT,
        quantity=MONEY,
        unit_price=MONEY,
    ),
}
