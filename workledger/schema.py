"""Declared schema of the bookkeeping and timesheet tables.

Every table is described once, as data, and that description drives
loading (declared types, no inference), defaults for omitted columns and
the integrity checks (required columns, unique keys, foreign keys,
enumerations and string limits).

Conventions of the stored data:

* ids are ``long``; 0 never names a row;
* a time of day is ``int`` seconds since midnight;
* money is ``double``;
* ``worker_id`` on ``day_entries`` and ``commands`` separates timelines
  (one per worker) and carries no constraint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    default: object = None
    max_length: int | None = None
    references: str | None = None
    enum: tuple[str, ...] | None = None
    unique: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    has_id: bool = True

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
DATE = T.DateType()
BOOL = T.BooleanType()
BIN = T.BinaryType()
TS_NTZ = T.TimestampNTZType()

# Allowed values of the three enumerated types, in declaration order.
ADDRESS_TYPES = ("seat", "correspondence", "branch")
REPORT_TYPES = ("vat", "reverse_charge", "social", "health", "income")
PAYMENT_TYPES = ("vat", "health_insurance", "social_insurance", "income_tax", "invoice", "salary")


def _id() -> Column:
    return Column("id", LONG, required=True, unique=True)


def _fk(name: str, parent: str, required: bool = False) -> Column:
    return Column(name, LONG, required=required, references=parent)


def _str(name: str, n: int | None = None, required: bool = False) -> Column:
    return Column(name, STR, required=required, max_length=n)


TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table("countries", (_id(), _str("english_name", 50, True))),
        Table("provinces", (_id(), _fk("country_id", "countries", True), _str("native_name", 20, True))),
        Table(
            "cities",
            (
                _id(),
                _fk("country_id", "countries", True),
                _fk("province_id", "provinces"),
                _str("postal_code", 10),
                _str("name", 50, True),
            ),
        ),
        Table(
            "city_parts",
            (_id(), _str("name", 50, True), _str("postal_code", 10, True), _fk("city_id", "cities", True)),
        ),
        Table(
            "streets",
            (_id(), _str("name", 50, True), _fk("city_id", "cities"), _fk("city_part_id", "city_parts")),
        ),
        Table(
            "house_numbers",
            (_id(), _fk("street_id", "streets"), _fk("city_id", "cities"), _str("value", 10)),
        ),
        Table(
            "trade_subjects",
            (
                _id(),
                _str("name", 255, True),
                _str("identification_number", 20),
                _str("vat", 20),
                Column("me", BOOL, default=False),
            ),
        ),
        Table(
            "address_links",
            (
                _id(),
                Column("type", STR, default="seat", enum=ADDRESS_TYPES),
                _fk("house_number_id", "house_numbers", True),
                _fk("trade_subject_id", "trade_subjects", True),
            ),
        ),
        Table("currencies", (_id(), _str("short_name", 10, True))),
        Table("banks", (_id(), _str("name", 255, True), _str("code", 10, True), _str("swift", 20, True))),
        Table(
            "bank_accounts",
            (
                _id(),
                _str("name", 40),
                _str("number", 20, True),
                _str("iban", 40),
                _fk("bank_id", "banks", True),
                _fk("currency_id", "currencies", True),
            ),
        ),
        Table(
            "exchange_rates",
            (
                _id(),
                Column("rate", DBL, required=True),
                _fk("bank_id", "banks", True),
                _fk("from_currency_id", "currencies", True),
                _fk("to_currency_id", "currencies", True),
                Column("date", DATE, required=True),
            ),
        ),
        Table(
            "vat_charges",
            (_id(), _fk("country_id", "countries", True), Column("percentage", DBL, required=True)),
        ),
        Table(
            "articles",
            (
                _id(),
                _str("name", 255),
                _str("description", 255),
                Column("unit_price", DBL),
                _fk("currency_id", "currencies"),
                _fk("vat_id", "vat_charges"),
                _fk("supplier_id", "trade_subjects"),
            ),
        ),
        Table(
            "invoices",
            (
                _id(),
                _str("sequence_number", 100, True),
                _fk("supplier_id", "trade_subjects", True),
                _fk("client_id", "trade_subjects", True),
                Column("generated_on", DATE, required=True),
                Column("taxable_supply_date", DATE, required=True),
                Column("due_date", DATE),
                _fk("currency_id", "currencies", True),
                Column("total_computed_base_amount", DBL),
                Column("total_computed_vat", DBL),
                Column("total_corrected_base_amount", DBL),
                Column("total_corrected_vat", DBL),
                Column("reverse_charge", BOOL, default=False),
                Column("paid", BOOL, default=False),
                _fk("exchange_rate_id", "exchange_rates"),
                Column("note", STR),
                Column("original_invoice", BIN),
                _str("original_invoice_md5", 100),
                Column("translated_invoice", BIN),
                _str("translated_invoice_md5", 100),
            ),
        ),
        Table(
            "invoice_articles",
            (
                _id(),
                _fk("invoice_id", "invoices", True),
                _fk("article_id", "articles", True),
                Column("amount", DBL, required=True),
                Column("note", STR),
            ),
        ),
        Table(
            "reports",
            (
                _id(),
                Column("date", DATE, required=True),
                Column("type", STR, required=True, enum=REPORT_TYPES),
                Column("to_pay", DBL),
                Column("to_receive", DBL),
            ),
        ),
        Table(
            "payments",
            (
                _id(),
                Column("date", DATE, required=True),
                Column("amount", DBL, default=0.0),
                Column("type", STR, required=True, enum=PAYMENT_TYPES),
                _fk("currency_id", "currencies", True),
                _fk("bank_account_id", "bank_accounts"),
                _fk("sender_id", "trade_subjects", True),
                _fk("receiver_id", "trade_subjects", True),
                _fk("vat_report_id", "reports"),
                _fk("income_report_id", "reports"),
            ),
        ),
        Table(
            "invoice_payments",
            (
                _id(),
                Column("amount", DBL, default=0.0),
                _fk("payment_id", "payments", True),
                _fk("invoice_id", "invoices", True),
                _fk("exchange_rate_id", "exchange_rates"),
            ),
        ),
        Table("projects", (_id(), _fk("trade_subject_id", "trade_subjects"), _str("name", 255))),
        Table("task_types", (_id(), Column("name", STR, max_length=100, unique=True))),
        Table(
            "tasks",
            (
                _id(),
                _fk("project_id", "projects"),
                _str("name", 255),
                _str("link", 255),
                _fk("task_type_id", "task_types"),
            ),
        ),
        Table(
            "day_entries",
            (
                _id(),
                _fk("task_id", "tasks"),
                Column("date", DATE),
                Column("start", INT),
                Column("stop", INT),
                Column("invoiced", BOOL, default=False),
                Column("worker_id", LONG),
            ),
        ),
    ]
}

# The tracking log: one row per start or stop call.  It is not part of the
# relational model, so it carries no constraints.
COMMANDS = Table(
    "commands",
    (
        Column("seq", LONG),
        Column("ts", TS_NTZ),
        Column("action", STR),
        Column("task_name", STR),
        Column("worker_id", LONG),
    ),
    has_id=False,
)

ALL_TABLES: dict[str, Table] = {**TABLES, COMMANDS.name: COMMANDS}

# Tables the reports and the tracker read; the rest are loaded and checked only.
CORE_TABLES = (
    "trade_subjects",
    "currencies",
    "banks",
    "exchange_rates",
    "invoices",
    "payments",
    "invoice_payments",
    "projects",
    "task_types",
    "tasks",
    "day_entries",
)

DAY_ENTRY_COLUMNS = TABLES["day_entries"].column_names
TASK_COLUMNS = TABLES["tasks"].column_names

# Limit of tasks.name; a longer name cannot be stored, so a start naming an
# unknown task with a longer name is refused.
TASK_NAME_LIMIT = TABLES["tasks"].column("name").max_length
