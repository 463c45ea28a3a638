"""Table declarations of the price book.

One ``TableSpec`` per state table holds its schema, natural key, the defaults
of its audit columns and the declared constraints that ``check_constraints``
counts. Source tables are described by their column lists only: they are read
as the ERP exports them.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import types as T

STRING = T.StringType()
BIGINT = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(19, 4)
DISCOUNT = T.DecimalType(19, 5)

AUDIT_COLUMNS = ("updated_by", "updated_date")


@dataclasses.dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    audited: bool = False
    # Columns that deal a large table to parts, which runs rewrite one by one.
    part_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIT = (("updated_by", STRING), ("updated_date", TS))

PRODUCT = TableSpec(
    "product",
    _schema(("product", STRING), ("product_type", STRING), ("business_unit", STRING),
            ("discontinued", BOOL), *_AUDIT),
    key=("product", "product_type"),
    not_null=("product", "product_type", "business_unit", "discontinued"),
    lengths=(("product", 25), ("product_type", 1), ("business_unit", 25), ("updated_by", 25)),
    audited=True,
)

PRODUCT_DISCONTINUED = TableSpec(
    "product_discontinued",
    _schema(("product", STRING), ("product_type", STRING), ("business_unit", STRING)),
    key=("product", "product_type"),
    not_null=("product", "product_type", "business_unit"),
    lengths=(("product", 25), ("product_type", 1), ("business_unit", 25)),
)

SHIP_TO = TableSpec(
    "ship_to",
    _schema(("st", BIGINT), ("status", STRING), *_AUDIT),
    key=("st",),
    not_null=("st", "status"),
    lengths=(("status", 2), ("updated_by", 25)),
    audited=True,
)

LIST_PRICE = TableSpec(
    "list_price",
    _schema(("sku", STRING), ("list_price", PRICE), ("effective_date", TS),
            ("expiration_date", TS), ("e1_updated_date", TS), *_AUDIT),
    key=("sku", "effective_date", "expiration_date"),
    not_null=("sku", "list_price"),
    lengths=(("sku", 25), ("updated_by", 25)),
    audited=True,
)

_QUOTE_FIELDS = (
    ("quote_type", STRING), ("quote_number", BIGINT), ("quote_status", STRING), ("sku", STRING),
    ("ppl", STRING), ("st", BIGINT), ("min_order_quantity", INT), ("discount", DISCOUNT),
    ("fixed_price", PRICE), ("effective_date", TS), ("expiration_date", TS),
    ("e1_updated_date", TS), *_AUDIT,
)
QUOTE_KEY = ("quote_type", "quote_number", "sku", "st", "min_order_quantity")
_QUOTE_LENGTHS = (("quote_type", 1), ("quote_status", 1), ("sku", 25), ("ppl", 3), ("updated_by", 25))

QUOTE_PRICE = TableSpec(
    "quote_price",
    _schema(*_QUOTE_FIELDS),
    key=QUOTE_KEY,
    not_null=("quote_type", "quote_number", "quote_status", "sku", "st", "min_order_quantity"),
    lengths=_QUOTE_LENGTHS,
    audited=True,
    part_by=("quote_number",),
)

# Each version of a stored quote, and the runs that wrote and replaced it.
QUOTE_PRICE_HISTORY = TableSpec(
    "quote_price_history",
    _schema(*[f for f in _QUOTE_FIELDS if f[0] not in AUDIT_COLUMNS], ("valid_from", TS), ("valid_to", TS)),
    key=(*QUOTE_KEY, "valid_from"),
    not_null=QUOTE_PRICE.not_null,
    lengths=tuple(limit for limit in _QUOTE_LENGTHS if limit[0] not in AUDIT_COLUMNS),
    part_by=("quote_number",),
)

# The dummy quote table has the quote table's columns; its key leaves out the
# ship-to, which is always the placeholder.
DUMMY_QUOTE_KEY = ("quote_type", "quote_number", "sku", "min_order_quantity")
DUMMY_QUOTE_PRICE = TableSpec(
    "dummy_quote_price",
    _schema(*_QUOTE_FIELDS),
    key=DUMMY_QUOTE_KEY,
    not_null=QUOTE_PRICE.not_null,
    lengths=_QUOTE_LENGTHS,
    audited=True,
    part_by=("quote_number",),
)

PRODUCT_ACTION = TableSpec(
    "product_action",
    _schema(("sku", STRING), ("action", STRING), *_AUDIT),
    not_null=("sku", "action"),
    lengths=(("sku", 25), ("action", 1), ("updated_by", 25)),
    audited=True,
)

PRODUCT_ACTION_BACKUP = dataclasses.replace(PRODUCT_ACTION, name="product_action_backup")

RESEARCH_GROUP = TableSpec(
    "research_group",
    _schema(("research_group_id", INT), ("research_group_name", STRING),
            ("research_group_contact_name", STRING), ("research_group_contact_phone", STRING),
            ("sourcing", STRING), *_AUDIT),
    key=("research_group_id",),
    not_null=("research_group_id", "research_group_name", "research_group_contact_name",
              "research_group_contact_phone", "sourcing"),
    lengths=(("research_group_name", 25), ("research_group_contact_name", 25),
             ("research_group_contact_phone", 25), ("sourcing", 25), ("updated_by", 25)),
    audited=True,
)

SHIP_TO_RESEARCH_GROUP = TableSpec(
    "ship_to_research_group",
    _schema(("st", BIGINT), ("research_group_id", INT), *_AUDIT),
    not_null=("st", "research_group_id"),
    lengths=(("updated_by", 25),),
    audited=True,
)

STATE_TABLES = {
    t.name: t
    for t in (PRODUCT, PRODUCT_DISCONTINUED, SHIP_TO, LIST_PRICE, QUOTE_PRICE, QUOTE_PRICE_HISTORY, DUMMY_QUOTE_PRICE,
              PRODUCT_ACTION, PRODUCT_ACTION_BACKUP, RESEARCH_GROUP, SHIP_TO_RESEARCH_GROUP)
}

# Tables that a price book may lack until a job first writes them, or that a site doesn't use.
OPTIONAL_TABLES = frozenset(t.name for t in (DUMMY_QUOTE_PRICE, QUOTE_PRICE_HISTORY, PRODUCT_ACTION_BACKUP, RESEARCH_GROUP,
                                             SHIP_TO_RESEARCH_GROUP))

# Columns the jobs read from the ERP source tables.
SOURCE_COLUMNS = {
    "item_branch": ("sku", "branch", "stocking_type", "ppl"),
    "base_price": ("sku", "price_group", "price_raw", "effective_jd", "expiration_jd", "updated_jd"),
    "address_book": ("address", "parent_address", "address_type"),
    "quote_header": ("quote_type", "quote_number", "quote_status", "country"),
    "quote_customer": ("quote_type", "quote_number", "address"),
    "quote_line": ("quote_type", "quote_number", "sku", "ppl", "qty_raw", "discount_raw",
                   "fixed_price_raw", "effective_jd", "expiration_jd", "updated_jd",
                   "updated_time", "country"),
}

QUOTE_LINE_SCHEMA = _schema(
    ("quote_type", STRING), ("quote_number", BIGINT), ("sku", STRING), ("ppl", STRING),
    ("qty_raw", BIGINT), ("discount_raw", BIGINT), ("fixed_price_raw", BIGINT),
    ("effective_jd", INT), ("expiration_jd", INT), ("updated_jd", INT), ("updated_time", INT),
    ("country", STRING),
)
