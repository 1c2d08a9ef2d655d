"""Column checks, profiling and choice.

Column names are metadata and are decided on the driver from the schema;
anything that depends on the data (does a column hold text, does it hold
UUIDs) is one distributed aggregate over all string columns at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lumbung.functions.text import WHITESPACE, strip_ws
from lumbung.sources.tables import MissingColumnsError, quoted, require_columns

# UUID text, versions 1-5 and variants 8, 9, a, b, either case.
UUID_PATTERN = (
    "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[1-5][0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$"
)
# Known record-id column names, in order of preference, compared ignoring case.
ID_NAMES = ["source_event_id", "event_id", "source_id", "id", "uuid", "external_uuid"]
# Known value column names, in order of preference, compared ignoring case and type.
VALUE_NAMES = ["raw_value", "value", "name", "note", "description", "title", "supplier_name", "text"]
# Name fragments that make a text column a labelling suggestion.
SUGGEST_WORDS = ["raw_value", "value", "name", "note", "description", "title", "paket", "penyedia", "status"]

PROFILE_SCHEMA = "table_name string, column_name string, position int, has_text boolean, has_uuid boolean"


def project_columns(
    df: DataFrame, columns: Sequence[str] | None, targets: Sequence[str], id_column: str
) -> DataFrame:
    """Requested columns (default all) in order, then each target not among them.

    The id column must exist but is not added. Any missing name fails with
    the sorted list of missing names.
    """
    wanted = list(columns) if columns is not None else list(df.columns)
    require_columns(df, [*wanted, *targets, id_column])
    output = wanted + [t for t in targets if t not in wanted]
    return df.select(*[quoted(c) for c in output])


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, has non-blank text, holds a UUID-like string.

    All string columns are profiled in a single aggregate; other types are
    false for both; an empty table gives false everywhere.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    text_cols = [(i, f.name) for i, f in enumerate(fields) if isinstance(f.dataType, StringType)]
    flags = {}
    if text_cols:
        aggs = []
        for i, name in text_cols:
            stripped = strip_ws(quoted(name))
            aggs.append(F.coalesce(F.bool_or(stripped != ""), F.lit(False)).alias(f"t{i}"))
            aggs.append(F.coalesce(F.bool_or(stripped.rlike(UUID_PATTERN)), F.lit(False)).alias(f"u{i}"))
        one = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"t{i}").alias("has_text"),
                F.col(f"u{i}").alias("has_uuid"),
            )
            for i, name in text_cols
        ]
        flags = one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    others = [
        (table_name, f.name, i + 1, False, False)
        for i, f in enumerate(fields)
        if not isinstance(f.dataType, StringType)
    ]
    result = spark.createDataFrame(others, PROFILE_SCHEMA)
    if text_cols:
        result = result.unionByName(
            flags.select(F.lit(table_name).alias("table_name"), "column_name", "position", "has_text", "has_uuid")
        )
    return result


def _match_ignoring_case(columns: Sequence[str], name: str) -> str | None:
    hits = [c for c in columns if c.lower() == name.lower()]
    return hits[-1] if hits else None


def resolve_id_column(df: DataFrame, table_name: str, preferred: str | None = "source_event_id") -> str:
    """The record-id column by the rule chain: preferred, known names, '_id' suffix, UUID content, first."""
    columns = df.columns
    if not columns:
        raise ValueError(f"table {table_name} has no columns")
    if preferred and preferred in columns:
        return preferred
    for name in ID_NAMES:
        hit = _match_ignoring_case(columns, name)
        if hit:
            return hit
    for c in columns:
        if c.lower().endswith("_id"):
            return c
    profile = profile_columns(df, table_name).where("has_uuid").orderBy("position").first()
    if profile is not None:
        return profile["column_name"]
    return columns[0]


def resolve_value_column(
    df: DataFrame, table_name: str, id_column: str, preferred: str | None = "raw_value"
) -> tuple[str, bool]:
    """The value column and whether it is not a string column (a warning).

    Rule chain: the exact preferred name; known value names ignoring case and
    type; the first text-holding column other than the id. No hit fails.
    """
    columns = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    chosen = None
    if preferred and preferred in columns:
        chosen = preferred
    if chosen is None:
        for name in VALUE_NAMES:
            chosen = _match_ignoring_case(columns, name)
            if chosen:
                break
    if chosen is None:
        profile = (
            profile_columns(df, table_name)
            .where(F.col("has_text") & (F.col("column_name") != id_column))
            .orderBy("position")
            .first()
        )
        if profile is None:
            raise ValueError(f"table {table_name} has no text column to label")
        chosen = profile["column_name"]
    return chosen, not isinstance(types[chosen], StringType)


def suggest_columns(df: DataFrame, table_name: str, id_column: str, limit: int = 3) -> DataFrame:
    """Up to ``limit`` text columns: keyword-named first, then other non-id ones, in schema order."""
    profile = profile_columns(df, table_name).where("has_text")
    keyword = F.lit(False)
    for word in SUGGEST_WORDS:
        keyword = keyword | F.lower("column_name").contains(word)
    tiered = profile.withColumn("_tier", F.when(keyword, 0).when(F.col("column_name") != id_column, 1))
    ranked = tiered.where(F.col("_tier").isNotNull()).orderBy("_tier", "position").limit(limit)
    return ranked.select(
        "table_name",
        F.row_number().over(Window.orderBy("_tier", "position")).cast("int").alias("rank"),
        "column_name",
    )


def validate_target_columns(specs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check enabled column specs against the tables' schemas; one row per enabled spec.

    ``problem`` is the first of blank_name, unknown_table, duplicate_name
    (same stripped name ignoring case as an earlier enabled spec of the
    table), missing_column (case-sensitive), not_text; else null.
    """
    spark = specs.sparkSession
    schema_rows = [
        (table, f.name, isinstance(f.dataType, StringType))
        for table, frame in tables.items()
        for f in frame.schema.fields
    ]
    columns = spark.createDataFrame(schema_rows, "source_table string, column_name string, is_text boolean")
    known = spark.createDataFrame([(t,) for t in tables], "source_table string")
    enabled = specs.where(F.col("enabled")).select(
        "spec_id",
        F.col("source_table"),
        strip_ws("column_name").alias("target_name"),
        F.when(strip_ws("hint") != "", strip_ws("hint")).alias("hint"),
    )
    same_name = Window.partitionBy("source_table", F.lower("target_name")).orderBy("spec_id")
    checked = (
        enabled.withColumn("_dup", F.row_number().over(same_name) > 1)
        .join(known.withColumn("_known", F.lit(True)), "source_table", "left")
        .join(
            columns.withColumnRenamed("column_name", "target_name"),
            ["source_table", "target_name"],
            "left",
        )
    )
    problem = (
        F.when(F.col("target_name") == "", F.lit("blank_name"))
        .when(F.col("_known").isNull(), F.lit("unknown_table"))
        .when(F.col("_dup"), F.lit("duplicate_name"))
        .when(F.col("is_text").isNull(), F.lit("missing_column"))
        .when(~F.col("is_text"), F.lit("not_text"))
    )
    return checked.select("spec_id", "target_name", "hint", problem.alias("problem"))


def check_targets(df: DataFrame, targets: Sequence[str]) -> None:
    """Fail unless target names are non-blank, unique ignoring case and present."""
    blank = [t for t in targets if not t.strip(WHITESPACE)]
    if blank:
        raise ValueError("a target column name is blank")
    lowered = [t.lower() for t in targets]
    if len(set(lowered)) != len(lowered):
        raise ValueError("target column names must be unique ignoring case")
    missing = [t for t in targets if t not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
