"""Data model for vehicle sales, the sales star schema and the retail exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALE_SCHEMA = _schema(
    branch_id=TEXT,
    dealer_id=TEXT,
    model_id=TEXT,
    revenue=LONG,
    units_sold=LONG,
    date_id=TEXT,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    branch_name=TEXT,
    dealer_name=TEXT,
)
SALE_COLUMNS = tuple(SALE_SCHEMA.names)

# Sale columns plus the number of the load that appended the row to the source.
DELIVERED_SALE_SCHEMA = StructType([*SALE_SCHEMA, *_schema(load_no=INT)])

# Delivered sale columns plus the bronze batch and file that contain the row.
BRONZE_SCHEMA = StructType([*DELIVERED_SALE_SCHEMA, *_schema(batch=TEXT, file=TEXT)])

SILVER_SCHEMA = StructType(
    [*SALE_SCHEMA, *_schema(model_category=TEXT, rev_per_unit=DOUBLE)]
)

# Maps each sale column to its header name in the sales files.
FEED_HEADERS = {
    "branch_id": "Branch_ID",
    "dealer_id": "Dealer_ID",
    "model_id": "Model_ID",
    "revenue": "Revenue",
    "units_sold": "Units_Sold",
    "date_id": "Date_ID",
    "sale_day": "Day",
    "sale_month": "Month",
    "sale_year": "Year",
    "branch_name": "BranchName",
    "dealer_name": "DealerName",
}


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: one member per business id, with its latest attributes.

    ``recency`` lists the input columns used to select a member's latest row. Leave it empty if the
    attributes are functionally dependent on the id.
    """

    name: str
    id: str
    attributes: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"


MODEL = Dimension("model", "model_id", ("model_category",))
BRANCH = Dimension("branch", "branch_id", ("branch_name",), recency=("date_id",))
DEALER = Dimension("dealer", "dealer_id", ("dealer_name",), recency=("date_id",))
DATE = Dimension("date", "date_id")

SALE_DIMENSIONS = (MODEL, BRANCH, DEALER, DATE)
SALE_IDS = tuple(dimension.id for dimension in SALE_DIMENSIONS)
FACT_KEYS = tuple(dimension.key for dimension in SALE_DIMENSIONS)
MEASURES = ("revenue", "units_sold", "rev_per_unit")

# The fields of each retail export, in file order. The "cateogry" typo matches the source exports.
RETAIL_SCHEMAS = {
    "departments": _schema(department_id=LONG, department_name=TEXT),
    "categories": _schema(
        category_id=LONG, category_department_id=LONG, category_name=TEXT
    ),
    "products": _schema(
        product_id=LONG,
        product_cateogry_id=LONG,
        product_name=TEXT,
        product_description=TEXT,
        product_price=DOUBLE,
        product_image=TEXT,
    ),
    "customers": _schema(
        customer_id=LONG,
        customer_fname=TEXT,
        customer_lname=TEXT,
        customer_email=TEXT,
        customer_password=TEXT,
        customer_street=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
        customer_zipcode=LONG,
    ),
    "orders": _schema(
        order_id=LONG, order_date=TEXT, order_customer_id=LONG, order_status=TEXT
    ),
    "order_items": _schema(
        order_item_id=LONG,
        order_item_order_id=LONG,
        order_item_product_id=LONG,
        order_item_quantity=LONG,
        order_item_subtotal=DOUBLE,
        order_item_product_price=DOUBLE,
    ),
}

# Only export files with this prefix contain data; the rest are notes and old copies.
DATA_FILE_PREFIX = "part-"
