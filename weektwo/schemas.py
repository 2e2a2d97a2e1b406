"""Schemas and key columns of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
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

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

PLAYER_KEY = ["user_id", "app_name", "platform", "puzzle_language"]
INSTALL_KEY = [*PLAYER_KEY, "install_date"]
# An edition is one app in one language. Models are versioned separately for each edition.
EDITION_KEY = ["app_name", "puzzle_language"]
COHORT_KEY = [*EDITION_KEY, "install_date"]

# Model features. Their order breaks ties between equally good splits.
FEATURE_COLUMNS = [
    "level_max",
    "load_days",
    "challenge_gids",
    "challenge_games",
    "coin_after",
    "enjoy_status_m",
    "iap_status_m",
]
# In both columns 1 means retained and 0 means churned.
LABEL_COLUMN = "retention_status_m"
PREDICTION_COLUMN = "retention_predict_m"


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base` followed by the given nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


PLAYER_SCHEMA = build_schema(
    user_id=BIGINT, app_name=STRING, platform=STRING, puzzle_language=STRING
)


def _build_event_schema(**extra_columns: DataType) -> StructType:
    return build_schema(
        PLAYER_SCHEMA, ts=TIMESTAMP, level=INT, **extra_columns, received_ts=TIMESTAMP
    )


EVENT_SCHEMAS = {
    "play_levels": _build_event_schema(coin_after=INT),
    "challenge_play_levels": _build_event_schema(
        challenge_level=INT, challenge_date=DATE
    ),
    "coin_gains": _build_event_schema(coin_before=INT, coin_award=INT),
    "coin_costs": _build_event_schema(coin_before=INT, cost=INT),
    "item_use": _build_event_schema(item_type=STRING),
    "reward_videos": _build_event_schema(slot=STRING),
    "sys_new_taps": _build_event_schema(name=STRING),
}

INSTALL_SCHEMA = build_schema(
    PLAYER_SCHEMA,
    install_date=DATE,
    bias=STRING,
    first_nation=STRING,
    first_iap_date=DATE,
)

REPORT_SCHEMA = build_schema(
    PLAYER_SCHEMA,
    install_date=DATE,
    first_nation=STRING,
    level_max=INT,
    load_days=BIGINT,
    challenge_gids=BIGINT,
    challenge_games=BIGINT,
    coin_after=BIGINT,
    enjoy_status=STRING,
    first_iap_date=DATE,
    retention_ts=TIMESTAMP,
    retention_predict=INT,
)
# Report columns derived from the raw tables during a build.
BUILT_COLUMNS = [
    c for c in REPORT_SCHEMA.names if c not in (*INSTALL_KEY, "retention_predict")
]

# Event facts used to build the report; see `operators.report`.
FACT_SCHEMA = build_schema(
    PLAYER_SCHEMA,
    event_date=DATE,
    challenge_date=DATE,
    name=STRING,
    balance_band=BIGINT,
    is_challenge=BOOLEAN,
    challenge_ts=TIMESTAMP,
    challenge_level=INT,
    is_counted=BOOLEAN,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    level_max=INT,
    balance_code=BIGINT,
)

PLAY_COLUMNS = [*PLAYER_KEY, "ts", "level", "coin_after"]
PLAY_SCHEMA = build_schema(
    PLAYER_SCHEMA, ts=TIMESTAMP, level=INT, coin_after=BIGINT, event_date=DATE
)

CATALOG_SCHEMA = build_schema(
    model_id=BIGINT,
    app_name=STRING,
    puzzle_language=STRING,
    model_version=INT,
    model_name=STRING,
    train_end=DATE,
    saved_ts=TIMESTAMP,
    max_depth=INT,
    max_leaf_nodes=INT,
)

NODE_SCHEMA = build_schema(
    model_id=BIGINT,
    node_no=INT,
    left_no=INT,
    right_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    n_churned=BIGINT,
    n_retained=BIGINT,
)

INSTALL_TABLE = "player_install_date"
TABLE_SCHEMAS = {
    INSTALL_TABLE: INSTALL_SCHEMA,
    **EVENT_SCHEMAS,
    "stored_report": REPORT_SCHEMA,
    "saved_models": CATALOG_SCHEMA,
    "tree_nodes": NODE_SCHEMA,
}

# Source types that can be cast losslessly to each target type.
_UPCASTABLE_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "string": {"boolean"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def has_string_ids(schema: StructType) -> bool:
    return "user_id" in schema.names and schema["user_id"].dataType == STRING


def with_string_ids(schema: StructType) -> StructType:
    """Return the schema with a string `user_id`, for games that use IDs such as UUIDs."""
    return build_schema(
        **{f.name: STRING if f.name == "user_id" else f.dataType for f in schema}
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Cast `df` to `schema` by column name, or raise a `SchemaError` listing every mismatch.

    String user IDs are left as strings, since IDs are only used for matching and sorting.
    """
    actual_types = dict(df.dtypes)
    if has_string_ids(df.schema):
        schema = with_string_ids(schema)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    errors = []
    for name, expected in expected_types.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif actual_types[name] != expected and actual_types[
            name
        ] not in _UPCASTABLE_FROM.get(expected, ()):
            errors.append(f"column {name} is {actual_types[name]}, expected {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in expected_types.items())
    )
