"""Declarative mapping from a parent/child table pair to nested documents.

A :class:`DocumentMapping` names the keys, the soft-delete flag, the required
columns and the money columns of the two source tables, and holds the documents that
they become as a tree of fields.  The build compiles the tree to columns, the expected side
compiles it to SQL, and the comparison takes field names from it, so a second pair
of tables needs a second mapping, not new code.  ``ORDERS`` maps the order store,
``PURCHASES`` the purchases from suppliers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

UNIT_PRICE = T.DecimalType(12, 2)
LINE_MONEY = T.DecimalType(22, 2)
ORDER_MONEY = T.DecimalType(38, 2)

# Constant provenance stamped on every document: the source system and the load mode.
PROVENANCE_SOURCE = "postgresql"
PROVENANCE_MODE = "snapshot"

# Gate rule messages, in evaluation order (position 1 to 16).
ORDER_RULE_MESSAGES = (
    "null order deletion flag",
    "null item deletion flag",
    "null order key",
    "duplicate order key",
    "null item key",
    "duplicate item key",
    "null item business key",
    "duplicate item business key",
    "orphan item",
    "invalid quantity: null or nonpositive quantity",
    "invalid price: null or negative price",
    "null required order value",
    "null required item value",
    "active order without active items",
    "null or overflow line total",
    "null or overflow order total",
)


@dataclass(frozen=True)
class Value:
    """One value of a document and the source columns that it is made from.

    Forms: ``plain`` (as it is), ``text`` (trimmed), ``lower`` and ``upper`` (trimmed, in that case), ``name`` (trimmed
    parts joined by a space), ``utc`` (an instant as text), ``money``, ``line_total``, and for the parent
    ``children`` (its nested children), ``total`` (of their line totals) and ``provenance``.
    """

    form: str
    columns: tuple[str, ...] = ()


#: The fields of an object in order; an object within it is another such dictionary.
Fields = dict[str, "Value | Fields"]


@dataclass(frozen=True)
class DocumentMapping:
    """Column roles of a parent table and its child table, and the documents that they become."""

    parent_key: str
    child_key: str
    child_parent_key: str
    child_order: str
    delete_flag: str
    quantity: str
    price: str
    parent_required: tuple[str, ...]
    child_required: tuple[str, ...]
    parent_table: str
    child_table: str
    parent_schema: T.StructType
    child_schema: T.StructType
    document: Fields  # without ``_id``, which is the parent key
    child: Fields
    #: Names that the expected documents use where they differ from those of the target.
    expected_names: dict[str, str] = field(default_factory=dict)
    rule_messages: tuple[str, ...] = ORDER_RULE_MESSAGES

    @property
    def child_business_key(self) -> tuple[str, str]:
        return (self.child_parent_key, self.child_order)

    @property
    def child_columns(self) -> tuple[str, ...]:
        return tuple(self.child_schema.names)

    @property
    def tables(self) -> dict[str, list[tuple[str, str]]]:
        """The source contract: table name -> ordered (column, type) list."""
        pairs = {self.parent_table: self.parent_schema, self.child_table: self.child_schema}
        return {name: [(f.name, f.dataType.simpleString()) for f in schema.fields] for name, schema in pairs.items()}

    @property
    def document_fields(self) -> tuple[str, ...]:
        return ("_id", *self.document)

    def field_of(self, form: str) -> str:
        """The document field of a form that only one has."""
        return next(name for name, value in self.document.items() if isinstance(value, Value) and value.form == form)

    @property
    def own_fields(self) -> tuple[str, ...]:
        """Document fields that come from the parent row alone."""
        made = {self.field_of(form) for form in ("children", "total", "provenance")}
        return tuple(name for name in self.document if name not in made)

    def child_field(self, column: str) -> str:
        """The field of a nested child that holds a source column (or ``line_total``)."""
        return next(name for name, value in self.child.items() if column in (*value.columns, value.form))

    def expected_name(self, name: str) -> str:
        return self.expected_names.get(name, name)


ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_first_name", T.StringType()),
        T.StructField("customer_last_name", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", UNIT_PRICE),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

CUSTOMER_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

PROVENANCE_TYPE = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("mode", T.StringType())]
)

# Document as stored in the target collection: money travels as text.
STORED_ITEM_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("lineNumber", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unitPrice", T.StringType()),
        T.StructField("lineTotal", T.StringType()),
    ]
)

STORED_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.LongType()),
        T.StructField("customer", CUSTOMER_TYPE),
        T.StructField("orderedAt", T.StringType()),
        T.StructField("updatedAt", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("items", T.ArrayType(STORED_ITEM_TYPE)),
        T.StructField("orderTotal", T.StringType()),
        T.StructField("migration", PROVENANCE_TYPE),
    ]
)

DOCUMENT_FIELDS = tuple(f.name for f in STORED_DOCUMENT_SCHEMA.fields)

ORDERS = DocumentMapping(
    parent_key="order_id",
    child_key="order_item_id",
    child_parent_key="order_id",
    child_order="line_number",
    delete_flag="is_deleted",
    quantity="quantity",
    price="unit_price",
    parent_required=(
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "order_status",
        "ordered_at",
        "updated_at",
    ),
    child_required=("sku", "updated_at"),
    parent_table="orders",
    child_table="order_items",
    parent_schema=ORDER_SCHEMA,
    child_schema=ITEM_SCHEMA,
    document={
        "customer": {
            "id": Value("plain", ("customer_id",)),
            "name": Value("name", ("customer_first_name", "customer_last_name")),
            "email": Value("lower", ("customer_email",)),
        },
        "orderedAt": Value("utc", ("ordered_at",)),
        "updatedAt": Value("utc", ("updated_at",)),
        "status": Value("upper", ("order_status",)),
        "items": Value("children"),
        "orderTotal": Value("total"),
        "migration": Value("provenance"),
    },
    child={
        "id": Value("plain", ("order_item_id",)),
        "lineNumber": Value("plain", ("line_number",)),
        "sku": Value("text", ("sku",)),
        "quantity": Value("plain", ("quantity",)),
        "unitPrice": Value("money", ("unit_price",)),
        "lineTotal": Value("line_total"),
    },
    expected_names={
        "orderedAt": "ordered_at",
        "updatedAt": "updated_at",
        "orderTotal": "order_total",
        "lineNumber": "line_number",
        "unitPrice": "unit_price",
        "lineTotal": "line_total",
    },
)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_no", T.LongType()),
        T.StructField("supplier_no", T.LongType()),
        T.StructField("placed_at", T.TimestampType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("contact_given", T.StringType()),
        T.StructField("contact_family", T.StringType()),
        T.StructField("contact_mail", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("voided", T.BooleanType()),
    ]
)

PURCHASE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("purchase_ref", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("article", T.StringType()),
        T.StructField("net_price", UNIT_PRICE),
        T.StructField("units", T.IntegerType()),
        T.StructField("voided", T.BooleanType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

PURCHASES = DocumentMapping(
    parent_key="purchase_no",
    child_key="line_id",
    child_parent_key="purchase_ref",
    child_order="position",
    delete_flag="voided",
    quantity="units",
    price="net_price",
    parent_required=("supplier_no", "contact_given", "contact_family", "contact_mail", "stage", "placed_at", "changed_at"),
    child_required=("article", "changed_at"),
    parent_table="purchases",
    child_table="purchase_lines",
    parent_schema=PURCHASE_SCHEMA,
    child_schema=PURCHASE_LINE_SCHEMA,
    document={
        "supplier": {
            "id": Value("plain", ("supplier_no",)),
            "name": Value("name", ("contact_given", "contact_family")),
            "mail": Value("lower", ("contact_mail",)),
        },
        "placedAt": Value("utc", ("placed_at",)),
        "changedAt": Value("utc", ("changed_at",)),
        "stage": Value("upper", ("stage",)),
        "lines": Value("children"),
        "total": Value("total"),
        "migration": Value("provenance"),
    },
    child={
        "id": Value("plain", ("line_id",)),
        "position": Value("plain", ("position",)),
        "article": Value("text", ("article",)),
        "units": Value("plain", ("units",)),
        "netPrice": Value("money", ("net_price",)),
        "amount": Value("line_total"),
    },
)
