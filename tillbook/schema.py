"""Explicit schema definitions. The library never uses schema inference."""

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
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()

PRICE = DecimalType(12, 2)
QUANTITY = DecimalType(12, 2)
RATING = DecimalType(4, 1)
MARGIN = DecimalType(4, 2)
REVENUE = DecimalType(24, 4)
PROFIT = DecimalType(28, 6)

# Enough precision and scale to hold the exact sum of any decimal type above.
TOTAL = DecimalType(38, 6)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRANSACTION = build_schema(
    invoice_id=LONG,
    branch=TEXT,
    city=TEXT,
    category=TEXT,
    unit_price=PRICE,
    quantity=QUANTITY,
    sale_date=DATE,
    sale_time=TEXT,
    payment_method=TEXT,
    rating=RATING,
    profit_margin=MARGIN,
)
FIELDS = tuple(TRANSACTION.names)
RAW_TEXT_FIELDS = FIELDS[1:]

RAW_TRANSACTION = build_schema(invoice_id=LONG, **dict.fromkeys(RAW_TEXT_FIELDS, TEXT))
SALE = build_schema(TRANSACTION, total_revenue=REVENUE, profit=PROFIT)
TILL_MESSAGE = build_schema(
    build_schema(message_id=LONG, received_at=TIMESTAMP), RAW_TRANSACTION
)
CORRECTION = build_schema(
    build_schema(correction_id=LONG, issued_at=TIMESTAMP, is_void=BooleanType()),
    TRANSACTION,
)
STOCK_COUNT = build_schema(
    count_id=LONG,
    counted_on=DATE,
    branch=TEXT,
    category=TEXT,
    on_hand=QUANTITY,
    on_order=QUANTITY,
    lead_days=IntegerType(),
    case_units=IntegerType(),
)
EXPORT_LINE = build_schema(file_id=LONG, line_no=LONG, line_text=TEXT)
HEADER_NAME = build_schema(header_name=TEXT, field_name=TEXT)

# A branch code that appears in two cities is reported as two separate outlets.
OUTLET_KEYS = ("branch", "city")

# The grain of inventory planning and demand forecasting.
SERIES_KEYS = (*OUTLET_KEYS, "category")

# Maximum lengths, in characters, of the name columns in a relational sales table.
TEXT_WIDTHS = {"branch": 20, "city": 50, "category": 50, "payment_method": 20}
NAME_FIELDS = tuple(TEXT_WIDTHS)

# Columns that analysts filter the sales table by.
LOOKUP_COLUMNS = ("branch", "city", "category", "sale_date", "payment_method")
