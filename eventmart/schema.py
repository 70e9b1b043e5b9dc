"""Raw export schema, event keys and stored table layouts."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()
_INTEGER = LongType()
_ATTRIBUTION = _struct(source=_TEXT, medium=_TEXT, campaign=_TEXT)

EXPORT_SCHEMA = _struct(
    event_date=_TEXT,
    event_timestamp=_INTEGER,
    event_previous_timestamp=_INTEGER,
    event_name=_TEXT,
    event_bundle_sequence_id=_INTEGER,
    user_pseudo_id=_TEXT,
    user_id=_TEXT,
    is_active_user=BooleanType(),
    event_params=ArrayType(
        _struct(key=_TEXT, value=_struct(string_value=_TEXT, int_value=_INTEGER))
    ),
    collected_traffic_source=_ATTRIBUTION,
    session_traffic_source_last_click=_ATTRIBUTION,
    privacy_info=_struct(analytics_storage=_TEXT, ads_storage=_TEXT),
    ecommerce=_struct(transaction_id=_TEXT, purchase_revenue=DoubleType()),
    device=_struct(category=_TEXT),
    geo=_struct(country=_TEXT),
)


def delivery_schema(export_schema: StructType = EXPORT_SCHEMA) -> StructType:
    """Prepend the shard date and arrival time columns to the export schema."""
    metadata_schema = _struct(shard_date=DateType(), exported_at=TimestampType())
    return StructType(metadata_schema.fields + export_schema.fields)


def merge_schemas(base: DataType, other: DataType | None) -> DataType:
    """Recursively add fields found only in ``other`` to ``base``, keeping ``base``'s types."""
    if isinstance(base, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(merge_schemas(base.elementType, other.elementType))
    if not (isinstance(base, StructType) and isinstance(other, StructType)):
        return base
    extra_fields = {f.name: f.dataType for f in other}
    base_fields = {
        f.name: merge_schemas(f.dataType, extra_fields.pop(f.name, None)) for f in base
    }
    return _struct(**base_fields, **extra_fields)


def find_type_changes(old: DataType, new: DataType, *path: str) -> list[str]:
    """Return the dotted paths of fields present in both schemas with different types."""
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return find_type_changes(old.elementType, new.elementType, *path)
    if not (isinstance(old, StructType) and isinstance(new, StructType)):
        return [] if old.simpleString() == new.simpleString() else [".".join(path)]
    return [
        changed_path
        for name in old.names
        if name in new.names
        for changed_path in find_type_changes(
            old[name].dataType, new[name].dataType, *path, name
        )
    ]


# Values of ``export_type``. The final feed sorts before the provisional one and takes precedence.
DAILY = "daily"
INTRADAY = "intraday"

# The mart's table name in job histories.
MART_LABEL = "stg_web__events"

# Event parameters extracted into columns, grouped by the value field they are read from.
TEXT_PARAMS = ("page_location", "page_title", "page_referrer")
INTEGER_PARAMS = ("ga_session_id", "engagement_time_msec")

# The exports have no unique ID, so events are identified by this composite key (null-safe).
EVENT_KEY = (
    "user_pseudo_id",
    "event_timestamp",
    "event_name",
    "event_bundle_sequence_id",
)
SESSION_KEY = ("user_pseudo_id", "ga_session_id")
CHANNEL_COLUMNS = ("session_source", "session_medium", "session_campaign")

# Orders one visitor's deduplicated events without ties.
EVENT_ORDER = ("event_timestamp", "event_bundle_sequence_id", "event_name")

# Column order matters: it is the final tiebreaker between two versions of an event.
FLAT_COLUMNS = (
    "event_date",
    "user_pseudo_id",
    "user_id",
    "event_name",
    "event_timestamp",
    "event_bundle_sequence_id",
    "event_previous_timestamp",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    *CHANNEL_COLUMNS,
    "analytics_storage_consent",
    "ads_storage_consent",
    "is_active_user",
    *TEXT_PARAMS,
    *INTEGER_PARAMS,
    "transaction_id",
    "purchase_revenue",
    "device_category",
    "geo_country",
)

# Event tables store these structs intact; their nested fields are flattened on read.
STRUCT_COLUMNS = ("ecommerce", "device", "geo")
STRUCT_FIELD_PATHS = {
    "transaction_id": "ecommerce.transaction_id",
    "purchase_revenue": "ecommerce.purchase_revenue",
    "device_category": "device.category",
    "geo_country": "geo.country",
}


def _without(columns: tuple[str, ...], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in columns if name not in excluded)


MART_LAYOUT = (*_without(FLAT_COLUMNS, *STRUCT_FIELD_PATHS), *STRUCT_COLUMNS)
OVERWRITE_LAYOUT = _without(
    MART_LAYOUT,
    "event_previous_timestamp",
    "page_title",
    "page_referrer",
    "engagement_time_msec",
    "device",
    "geo",
)
CHECKPOINT_LAYOUT = _without(OVERWRITE_LAYOUT, "ads_storage_consent", "ecommerce")
BACKFILL_LAYOUT = (
    *_without(
        MART_LAYOUT,
        "event_previous_timestamp",
        *TEXT_PARAMS,
        *INTEGER_PARAMS,
        *STRUCT_COLUMNS
    ),
    "event_params",
    *STRUCT_COLUMNS,
)
