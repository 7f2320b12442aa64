"""Explicit schemas for the input tables. Schema inference is not used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _required(**types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def _optional(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


CUSTOMER_ATTRIBUTES = {
    "age": IntegerType(),
    "gender": StringType(),
    "location": StringType(),
    "membership_level": StringType(),
    "registration_date": DateType(),
}

CUSTOMER_SCHEMA = StructType(_required(customer_id=StringType(), **CUSTOMER_ATTRIBUTES))

# A point-of-sale transaction. `amount` is the transaction total and is negative for refunds.
TRANSACTION_SCHEMA = StructType(
    _required(transaction_id=StringType())
    + _optional(
        customer_id=StringType(),
        transaction_date=DateType(),
        product_category=StringType(),
        amount=DoubleType(),
        quantity=IntegerType(),
        payment_method=StringType(),
        hour_of_day=IntegerType(),
    )
)

TABLE_SCHEMAS = {
    "shop_customers": CUSTOMER_SCHEMA,
    "shop_transactions": StructType(
        TRANSACTION_SCHEMA.fields + _required(received_at=TimestampNTZType())
    ),
    "transaction_feed": StructType(
        _required(
            line_id=LongType(), file_name=StringType(), received_at=TimestampNTZType()
        )
        + _optional(raw_line=StringType())
    ),
    "signup_feed": StructType(
        _required(line_id=LongType(), file_name=StringType())
        + _optional(raw_line=StringType())
    ),
    "customer_updates": StructType(
        _required(
            update_id=LongType(),
            customer_id=StringType(),
            changed_at=TimestampNTZType(),
            received_at=TimestampNTZType(),
            is_deleted=BooleanType(),
        )
        + _optional(**CUSTOMER_ATTRIBUTES)
    ),
    "transaction_corrections": StructType(
        _required(
            correction_id=LongType(),
            transaction_id=StringType(),
            corrected_at=TimestampNTZType(),
            is_void=BooleanType(),
        )
        + _optional(
            customer_id=StringType(),
            product_category=StringType(),
            amount=DoubleType(),
            reason=StringType(),
        )
    ),
    "campaign_contacts": StructType(
        _required(
            contact_id=LongType(),
            campaign=StringType(),
            contacted_at=TimestampNTZType(),
            is_holdout=BooleanType(),
        )
        + _optional(customer_id=StringType(), channel=StringType())
    ),
    "label_spellings": StructType(
        _required(
            spelling=StringType(), field_name=StringType(), proper_label=StringType()
        )
    ),
    # Wholesale (TPC-H) tables. Only the columns in use are declared.
    "customer": StructType(_required(c_custkey=LongType())),
    "orders": StructType(
        _optional(
            o_custkey=LongType(),
            o_totalprice=DoubleType(),
            o_orderdate=TimestampNTZType(),
        )
    ),
}
