"""Table schemas and schema validation for incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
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


class SchemaError(ValueError):
    """Raised when a declared column is missing from incoming data or has the wrong type."""


def _fields(
    names: str, data_type: DataType = StringType(), nullable: bool = True
) -> list[StructField]:
    return [StructField(name, data_type, nullable) for name in names.split()]


POINT = StructType(_fields("lon lat", DoubleType()))

INSPECTIONS = StructType(
    _fields("app_libelle_etablissement siret adresse_2_ua code_postal libelle_commune")
    + _fields("date_inspection", TimestampNTZType())
    + _fields("app_libelle_activite_etablissement synthese_eval_sanit")
    + _fields("app_code_synthese_eval_sanit", IntegerType())
    + _fields("agrement")
    + _fields("geores", BinaryType())
    + _fields(
        "filtre ods_type_activite reg_name reg_code dep_name dep_code com_name com_code"
    )
)

VENUES = StructType(
    _fields(
        "meta_osm_id name type operator brand cuisine vegetarian vegan opening_hours wheelchair"
    )
    + _fields("delivery takeaway drive_through internet_access capacity stars smoking")
    + _fields("wikidata brand_wikidata siret phone website facebook")
    + _fields(
        "meta_name_com meta_code_com meta_name_dep meta_code_dep meta_name_reg meta_code_reg"
    )
    + _fields("meta_geo_point", BinaryType())
    + _fields("meta_osm_url")
    + _fields("meta_first_update meta_last_update", TimestampNTZType())
    + _fields("meta_versions_number meta_users_number", IntegerType())
)

_SNAPSHOT_DATE = _fields("snapshot_date", DateType(), nullable=False)
INSPECTION_EXPORTS = StructType(INSPECTIONS.fields + _SNAPSHOT_DATE)
VENUE_EXPORTS = StructType(VENUES.fields + _SNAPSHOT_DATE)

INSPECTION_ARCHIVE = StructType(
    INSPECTIONS.fields
    + _fields("first_seen last_seen", DateType())
    + _fields("exports_seen", LongType())
    + _fields("in_latest", BooleanType())
)

HYGIENE_ALERTS = StructType(
    _fields("meta_osm_id", LongType())
    + _fields("siret")
    + _fields("date_inspection", DateType())
    + _fields("grade", LongType())
)

RESPONSE_LOG = StructType(
    _fields("meta_osm_id", LongType(), nullable=False)
    + _fields("response", nullable=False)
    + _fields("created_at", TimestampNTZType(), nullable=False)
)

API_REPLIES = StructType(
    _fields("call_id", LongType(), nullable=False)
    + _fields("endpoint", nullable=False)
    + _fields("meta_osm_id", LongType())
    + _fields("location_id")
    + _fields("status_code", IntegerType())
    + _fields("response")
    + _fields("created_at", TimestampNTZType(), nullable=False)
)

SCHEMAS_BY_TABLE = {
    "inspections": INSPECTIONS,
    "inspection_exports": INSPECTION_EXPORTS,
    "venues": VENUES,
    "venue_exports": VENUE_EXPORTS,
    "google_responses": RESPONSE_LOG,
    "tripadvisor_searches": RESPONSE_LOG,
    "tripadvisor_details": RESPONSE_LOG,
    "api_replies": API_REPLIES,
}


def validate_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df` unchanged, or raise `SchemaError` on a missing column or type mismatch. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df
