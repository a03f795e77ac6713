"""Data checks: declared rules on tables, evaluated as Spark jobs that report, never reject.

A check names a table, a column (or several) and a rule. ``run_checks`` evaluates a whole suite
with as few passes as the rules allow: all row-level rules of one table (not NULL, in range,
accepted values) share one scan and one aggregation; each keyed rule (unique, unique
combination, relationship) is one aggregation or anti join; type rules read only the schema.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schemas import LEDGER_COLUMNS


# Accepted code lists of the store's tables.
CURRENCIES = ["JPY", "GBP", "CAD", "USD", "PLN", "EUR"]
STAGED_CURRENCIES = CURRENCIES + ["CHF"]
PAYMENT_METHODS = ["Credit Card", "Store Wallet", "PayPal", "Paysafecard", "Bank Transfer"]
PRODUCT_TYPES = ["Game", "Subscription", "Expansion", "Bundle", "DLC", "In-game Item"]
RATE_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CAD", "CHF"]
GENRES = ["Strategy", "Racing", "Action", "FPS", "Puzzle", "Adventure", "RPG", "Simulation", "Indie", "Sports"]
PSP_CURRENCIES = ["USD", "PLN", "EUR", "CAD", "JPY", "GBP"]
STATUSES = ["SUCCESS", "FAILED", "PENDING", "CANCELLED"]

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Check:
    """One declared rule. ``columns`` holds several columns for a unique combination."""

    table: str
    column: str
    check: str
    severity: str = "error"
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    parent: str | None = None
    parent_column: str | None = None
    columns: tuple = field(default_factory=tuple)
    expected_type: str | None = None

    @property
    def column_label(self) -> str:
        return ", ".join(self.columns) if self.columns else self.column


# --- single-rule operators (each returns the failing rows) -----------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value carried by two or more rows, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """(column_name, value, rows) for each non-NULL value outside its column's list."""
    entries = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c, vals in columns.items()
            ]
        )
    )
    bad = df.select(entries.alias("_bad")).where(F.size("_bad") > 0).select(F.explode("_bad").alias("e"))
    return bad.groupBy(F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent_column`` value."""
    # Not made distinct: an anti join needs it not, and adaptive execution can then split a hot key.
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each tuple of ``columns`` carried by two or more rows; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def range_violation(column: str, min_value: float | None, max_value: float | None) -> Column:
    """True where a non-NULL value lies outside the inclusive bounds."""
    c = F.col(column)
    conds = []
    if min_value is not None:
        conds.append(c < F.lit(min_value))
    if max_value is not None:
        conds.append(c > F.lit(max_value))
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def check_range(df: DataFrame, column: str, min_value: float | None = None, max_value: float | None = None) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive bounds; NULL passes."""
    return df.where(range_violation(column, min_value, max_value))


def type_matches(actual: T.DataType, expected: str) -> bool:
    """Whether a stored type meets a declared SQL type name."""
    if expected == "numeric":
        return isinstance(actual, T.DecimalType)
    if expected == "double precision":
        return isinstance(actual, T.DoubleType)
    if expected == "timestamp without time zone":
        return isinstance(actual, T.TimestampNTZType)
    if expected == "date":
        return isinstance(actual, T.DateType)
    return actual.simpleString() == expected


def check_column_type(
    spark: SparkSession, columns: list[tuple[str, T.StructType, str, str, str]]
) -> DataFrame:
    """One row per (relation, its schema as stored, column, expected type, severity): the stored type and a verdict."""
    rows = []
    for relation, schema, column, expected, severity in columns:
        actual = schema[column].dataType
        rows.append((relation, column, expected, actual.simpleString(), severity, type_matches(actual, expected)))
    names = "relation string, column_name string, expected_type string, actual_type string, severity string, passed boolean"
    return spark.createDataFrame(rows, names)


# --- suites ----------------------------------------------------------------------------------


def _row_level_failures(table: str, df: DataFrame, checks: list[Check]) -> DataFrame | None:
    """Failure counts of a table's not-NULL, range and accepted-value rules in one pass."""
    counted = [c for c in checks if c.check in ("not_null", "range")]
    accepted = [c for c in checks if c.check == "accepted_values"]
    if not counted and not accepted:
        return None
    aggs = []
    for i, c in enumerate(counted):
        pred = F.col(c.column).isNull() if c.check == "not_null" else range_violation(c.column, c.min_value, c.max_value)
        aggs.append(F.count_if(pred).cast("bigint").alias(f"_c{i}"))
    for i, c in enumerate(accepted):
        off_list = F.when(F.col(c.column).isNotNull() & ~F.col(c.column).isin(*c.values), F.col(c.column))
        aggs.append(F.count_distinct(off_list).cast("bigint").alias(f"_a{i}"))
    one = df.agg(*aggs)
    labelled = [(f"_c{i}", c) for i, c in enumerate(counted)] + [(f"_a{i}", c) for i, c in enumerate(accepted)]
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.column_label).alias("column_name"),
                    F.lit(c.check).alias("check_name"),
                    F.lit(c.severity).alias("severity"),
                    F.col(name).alias("failures"),
                )
                for name, c in labelled
            ]
        )
    )
    return one.select(stack.alias("r")).select("r.*")


def _keyed_failures(c: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[c.table]
    if c.check == "unique":
        failing = check_unique(df, c.column)
    elif c.check == "unique_combination":
        failing = check_unique_combination(df, list(c.columns))
    elif c.check == "relationships":
        parent = tables[c.parent].select(c.parent_column)
        failing = check_relationship(df.select(c.column), c.column, parent, c.parent_column)
    else:
        raise ValueError(f"unknown keyed check {c.check}")
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(c.table).alias("table_name"),
        F.lit(c.column_label).alias("column_name"),
        F.lit(c.check).alias("check_name"),
        F.lit(c.severity).alias("severity"),
        "failures",
    )


def run_checks(
    spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check], stored: dict[str, T.StructType] | None = None
) -> DataFrame:
    """Evaluate a suite; one row per check with failures and status (pass, warn or error).

    ``stored`` has the schemas of tables whose columns were cast when they were read, for the type checks.
    """
    schemas = {name: df.schema for name, df in tables.items()} | (stored or {})
    parts: list[DataFrame] = []
    for table in dict.fromkeys(c.table for c in checks):
        row_level = _row_level_failures(table, tables[table], [c for c in checks if c.table == table])
        if row_level is not None:
            parts.append(row_level)
    for c in checks:
        if c.check in ("unique", "unique_combination", "relationships"):
            parts.append(_keyed_failures(c, tables))
    typed = [
        (c.table, c.column_label, c.check, c.severity, 0 if type_matches(schemas[c.table][c.column].dataType, c.expected_type) else 1)
        for c in checks
        if c.check == "type"
    ]
    if typed:
        parts.append(spark.createDataFrame(typed, RESULT_SCHEMA))
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def source_checks() -> list[Check]:
    """The 40 declared tests on the four raw tables."""
    nn = {
        "raw_transactions": ["transaction_id", "user_id", "game_id", "transaction_date", "amount", "currency", "payment_method", "product_type"],
        "exchange_rates": ["date", "currency_from", "currency_to", "rate"],
        "game_metadata": ["game_id", "game_title", "genre", "release_date"],
        "psp_transactions": ["psp_transaction_id", "psp_amount", "psp_currency", "psp_timestamp", "status"],
    }
    checks = [Check(t, c, "not_null") for t, cols in nn.items() for c in cols]
    checks += [
        Check("raw_transactions", "transaction_id", "unique"),
        Check("game_metadata", "game_id", "unique"),
        Check("psp_transactions", "psp_transaction_id", "unique"),
        Check("raw_transactions", "currency", "accepted_values", values=tuple(CURRENCIES)),
        Check("raw_transactions", "payment_method", "accepted_values", values=tuple(PAYMENT_METHODS)),
        Check("raw_transactions", "product_type", "accepted_values", values=tuple(PRODUCT_TYPES)),
        Check("exchange_rates", "currency_from", "accepted_values", values=tuple(RATE_CURRENCIES)),
        Check("game_metadata", "genre", "accepted_values", values=tuple(GENRES)),
        Check("psp_transactions", "psp_currency", "accepted_values", values=tuple(PSP_CURRENCIES)),
        Check("psp_transactions", "status", "accepted_values", values=tuple(STATUSES)),
        Check("raw_transactions", "game_id", "relationships", "warn", parent="game_metadata", parent_column="game_id"),
        Check("psp_transactions", "original_transaction_id", "relationships", parent="raw_transactions", parent_column="transaction_id"),
        Check("raw_transactions", "amount", "range", min_value=0),
        Check("psp_transactions", "psp_amount", "range", min_value=0),
        Check("exchange_rates", "rate", "range", min_value=0.0001),
        Check("exchange_rates", "date", "unique_combination", columns=("date", "currency_from", "currency_to")),
        Check("raw_transactions", "amount", "type", "warn", expected_type="numeric"),
        Check("exchange_rates", "rate", "type", "warn", expected_type="numeric"),
        Check("psp_transactions", "psp_amount", "type", "warn", expected_type="numeric"),
    ]
    return checks


def model_checks() -> list[Check]:
    """The 58 declared tests on staged, dimension, settled-sales and daily-revenue outputs."""
    r, t, p, g, f, s = (
        "stage_rates",
        "stage_transactions",
        "stage_payments",
        "game_dimension",
        "daily_revenue_build",
        "settled_sales",
    )
    return [
        Check(r, "date", "not_null"),
        Check(r, "currency_from", "not_null"),
        Check(r, "currency_from", "accepted_values", values=tuple(RATE_CURRENCIES)),
        Check(r, "currency_to", "not_null"),
        Check(r, "rate", "not_null"),
        Check(r, "rate", "range", min_value=0.0001),
        Check(r, "date", "unique_combination", "warn", columns=("date", "currency_from", "currency_to")),
        Check(t, "transaction_id", "unique"),
        Check(t, "transaction_id", "not_null"),
        Check(t, "user_id", "not_null"),
        Check(t, "game_id", "not_null"),
        Check(t, "game_id", "relationships", "warn", parent=g, parent_column="game_key"),
        Check(t, "transaction_date", "not_null"),
        Check(t, "transaction_date", "type", expected_type="date"),
        Check(t, "amount", "not_null"),
        Check(t, "amount", "type", expected_type="double precision"),
        Check(t, "amount", "range", min_value=0),
        Check(t, "currency", "not_null"),
        Check(t, "currency", "accepted_values", values=tuple(STAGED_CURRENCIES)),
        Check(t, "payment_method", "not_null"),
        Check(t, "payment_method", "accepted_values", values=tuple(PAYMENT_METHODS)),
        Check(t, "product_type", "not_null"),
        Check(t, "product_type", "accepted_values", values=tuple(PRODUCT_TYPES)),
        Check(p, "psp_transaction_id", "unique"),
        Check(p, "psp_transaction_id", "not_null"),
        Check(p, "original_transaction_id", "relationships", parent="raw_transactions", parent_column="transaction_id"),
        Check(p, "psp_amount", "not_null"),
        Check(p, "psp_amount", "type", expected_type="numeric"),
        Check(p, "psp_amount", "range", min_value=0),
        Check(p, "psp_currency", "not_null"),
        Check(p, "psp_currency", "accepted_values", values=tuple(PSP_CURRENCIES)),
        Check(p, "psp_timestamp", "not_null"),
        Check(p, "psp_timestamp", "type", expected_type="timestamp without time zone"),
        Check(p, "status", "not_null"),
        Check(p, "status", "accepted_values", values=tuple(STATUSES)),
        Check(g, "game_key", "unique"),
        Check(g, "game_key", "not_null"),
        Check(g, "game_title", "not_null"),
        Check(g, "genre", "not_null"),
        Check(g, "genre", "accepted_values", values=tuple(GENRES)),
        Check(g, "release_date", "not_null"),
        Check(f, "transaction_date", "not_null"),
        Check(f, "transaction_date", "type", expected_type="date"),
        Check(f, "product_type", "not_null"),
        Check(f, "genre", "not_null"),
        Check(f, "payment_method", "not_null"),
        Check(s, "transaction_id", "unique"),
        Check(s, "transaction_id", "not_null"),
        Check(s, "user_id", "not_null"),
        Check(s, "game_id", "not_null"),
        Check(s, "transaction_date", "not_null"),
        Check(s, "transaction_date", "type", expected_type="date"),
        Check(s, "payment_method", "not_null"),
        Check(s, "payment_method", "accepted_values", values=tuple(PAYMENT_METHODS)),
        Check(s, "product_type", "not_null"),
        Check(s, "product_type", "accepted_values", values=tuple(PRODUCT_TYPES)),
        Check(s, "amount_pln", "not_null"),
        Check(s, "amount_pln", "range", min_value=0),
    ]


# --- freshness -------------------------------------------------------------------------------

DAY_SECONDS = 86_400


@dataclass(frozen=True)
class Freshness:
    table: str
    column: str
    warn_after_days: int
    error_after_days: int


SOURCE_FRESHNESS = [
    Freshness("raw_transactions", "transaction_date", 1, 3),
    Freshness("exchange_rates", "date", 14, 30),
]

DEFAULT_NOW = dt.datetime(2025, 7, 15, 12, 0, 0)


def check_freshness(df: DataFrame, rule: Freshness, now: dt.datetime | None = DEFAULT_NOW) -> DataFrame:
    """One row: the newest value as a timestamp, its age in seconds and pass, warn or error.

    ``now`` has no time zone; None stands for the present time in UTC.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    newest = F.max(F.col(rule.column)).cast("timestamp_ntz")
    one = df.agg(newest.alias("newest"))
    age = F.timestamp_diff("SECOND", F.col("newest"), F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")).cast("bigint")
    status = (
        F.when(F.col("newest").isNull() | (F.col("age_seconds") > rule.error_after_days * DAY_SECONDS), F.lit("error"))
        .when(F.col("age_seconds") > rule.warn_after_days * DAY_SECONDS, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return (
        one.select(F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"), "newest", age.alias("age_seconds"))
        .withColumn("status", status)
    )


def source_freshness(tables: dict[str, DataFrame], now: dt.datetime | None = DEFAULT_NOW) -> DataFrame:
    """Freshness of the newest sale and the newest rate."""
    return reduce(DataFrame.unionByName, [check_freshness(tables[r.table], r, now) for r in SOURCE_FRESHNESS])


# --- quarantine ------------------------------------------------------------------------------


NULL_KEYS = 1024


def _flag_listed(df: DataFrame, key: str, listed: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true where the non-NULL ``key`` is in the one column of distinct values ``listed``.

    A NULL key joins as one of ``NULL_KEYS`` texts that no value has, so that such rows spread over many tasks.
    """
    spread = F.concat(F.lit("\0"), F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEYS)).cast("string"))
    keyed = df.withColumn("_key", F.coalesce(F.col(key).cast("string"), spread))
    values = listed.select(F.col(listed.columns[0]).cast("string").alias("_key"), F.lit(True).alias("_listed"))
    return keyed.join(values, "_key", "left").select(*df.columns, F.coalesce("_listed", F.lit(False)).alias(flag))


def flag_repeated(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true where the non-NULL ``key`` occurs on two or more rows."""
    return _flag_listed(df, key, check_unique(df, key).select(key), flag)


def flag_missing_parent(df: DataFrame, key: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true where the non-NULL ``key`` equals no parent key."""
    used = df.select(key).where(F.col(key).isNotNull()).distinct()
    missing = check_relationship(used, key, parent_keys, parent_keys.columns[0])
    return _flag_listed(df, key, missing, flag)


def reasons_column(pairs: list[tuple[Column, str]]) -> Column:
    """The labels whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]))


def ledger_reasons(df: DataFrame, games: DataFrame | None = None, repeated_flag: str = "_dup") -> Column:
    """Quarantine reasons of a sales-ledger row, given a repeated-id flag column."""
    cols = ["transaction_id", "user_id", "game_id", "transaction_date", "amount", "currency", "payment_method", "product_type"]
    pairs = [(F.col(c).isNull(), f"null_{c}") for c in cols]
    pairs += [
        (F.coalesce(F.col(repeated_flag), F.lit(False)), "duplicate_id"),
        (F.col("currency").isNotNull() & ~F.col("currency").isin(*CURRENCIES), "bad_currency"),
        (F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS), "bad_payment_method"),
        (F.col("product_type").isNotNull() & ~F.col("product_type").isin(*PRODUCT_TYPES), "bad_product_type"),
        (F.coalesce(F.col("amount") < 0, F.lit(False)), "negative_amount"),
        (F.col("_unknown_game"), "unknown_game"),
    ]
    return reasons_column(pairs)


def quarantine_raw_transactions(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every ledger row with its list of reasons (empty for clean rows)."""
    cols = raw.columns
    flagged = flag_repeated(raw, "transaction_id", "_dup")
    flagged = flag_missing_parent(flagged, "game_id", metadata.select("game_id"), "_unknown_game")
    return flagged.select(*cols, ledger_reasons(flagged, metadata).alias("reasons"))


def quarantine_psp_transactions(raw: DataFrame, ledger: DataFrame, sentinel: str = "PSP_NOMATCH%") -> DataFrame:
    """Every payment row with its list of reasons (empty for clean rows)."""
    cols = raw.columns
    flagged = flag_repeated(raw, "psp_transaction_id", "_dup")
    flagged = flag_missing_parent(flagged, "original_transaction_id", ledger.select("transaction_id"), "_unknown_sale")
    pairs = [(F.col(c).isNull(), f"null_{c}") for c in ["psp_transaction_id", "psp_amount", "psp_currency", "psp_timestamp", "status"]]
    pairs += [
        (F.coalesce(F.col("_dup"), F.lit(False)), "duplicate_id"),
        (F.coalesce(F.col("psp_transaction_id").like(sentinel), F.lit(False)), "no_match_id"),
        (F.col("psp_currency").isNotNull() & ~F.col("psp_currency").isin(*PSP_CURRENCIES), "bad_currency"),
        (F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES), "bad_status"),
        (F.coalesce(F.col("psp_amount") < 0, F.lit(False)), "negative_amount"),
        (F.col("_unknown_sale"), "unknown_sale"),
    ]
    return flagged.select(*cols, reasons_column(pairs).alias("reasons"))


def null_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL among ``columns``, plus the names of those NULL columns in order."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(*df.columns, names.alias("null_columns")).where(F.size("null_columns") > 0)


# Reference SQL of the single-rule checks, for DuckDB over the raw tables.
CHECK_UNIQUE_SQL = """
select transaction_id, count(*) as occurrences from raw_transactions
where transaction_id is not null group by 1 having count(*) > 1
"""

CHECK_RANGE_SQL = """
select transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method, product_type
from raw_transactions where amount < 0
"""

CHECK_RELATIONSHIP_SQL = """
select psp_transaction_id, original_transaction_id, psp_amount, psp_currency, psp_timestamp, status
from psp_transactions p
where original_transaction_id is not null
  and not exists (select 1 from raw_transactions r where r.transaction_id = p.original_transaction_id)
"""

CHECK_UNIQUE_COMBINATION_SQL = """
select "date", currency_from, currency_to, count(*) as occurrences, count(distinct rate) as distinct_rates
from exchange_rates group by 1, 2, 3 having count(*) > 1
"""


def _null_columns_sql(columns: list[str]) -> str:
    names = ", ".join(f"case when {c} is null then '{c}' end" for c in columns)
    any_null = " or ".join(f"{c} is null" for c in columns)
    return (
        f"select {', '.join(columns)}, list_filter([{names}], lambda x: x is not null) as null_columns\n"
        f"from raw_transactions where {any_null}"
    )


def _accepted_values_sql(lists: dict[str, list[str]]) -> str:
    parts = []
    for column, values in lists.items():
        quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
        parts.append(
            f"select '{column}' as column_name, {column} as value, count(*) as rows from raw_transactions "
            f"where {column} is not null and {column} not in ({quoted}) group by 2"
        )
    return "\nunion all\n".join(parts)


CHECK_NOT_NULL_SQL = _null_columns_sql(LEDGER_COLUMNS)

CHECK_ACCEPTED_VALUES_SQL = _accepted_values_sql(
    {"currency": CURRENCIES, "payment_method": PAYMENT_METHODS, "product_type": PRODUCT_TYPES}
)
