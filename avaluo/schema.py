"""Column names and schema definitions for the listing tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = "id"
TITLE = "titulo"
DESCRIPTION = "descripcion"
ADDRESS = "direccion"
TYPE = "tipodepropiedad"
CITY = "ciudad"
STATE = "provincia"
AGE = "antiguedad"
ROOMS = "habitaciones"
GARAGES = "garages"
BATHROOMS = "banos"
COVERED_AREA = "metroscubiertos"
TOTAL_AREA = "metrostotales"
ZONE = "idzona"
DATE = "fecha"
PRICE = "precio"

CATEGORICAL_COLUMNS = (TYPE, CITY, STATE)
AREA_COLUMNS = (COVERED_AREA, TOTAL_AREA)
MEASURE_COLUMNS = (AGE, ROOMS, GARAGES, BATHROOMS, *AREA_COLUMNS)
COORDINATE_COLUMNS = ("lat", "lng")
AMENITY_COLUMNS = ("gimnasio", "usosmultiples", "piscina")
NEARBY_FACILITY_COLUMNS = ("escuelascercanas", "centroscomercialescercanos")
FLAG_COLUMNS = (*AMENITY_COLUMNS, *NEARBY_FACILITY_COLUMNS)
NUMERIC_PREDICTORS = (*MEASURE_COLUMNS, ZONE, *COORDINATE_COLUMNS, *FLAG_COLUMNS)
NUMERIC_COLUMNS = (*NUMERIC_PREDICTORS, PRICE)

UNPRICED_LISTING_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        *(
            StructField(name, StringType())
            for name in (TITLE, DESCRIPTION, TYPE, ADDRESS)
        ),
        *(StructField(name, StringType()) for name in (CITY, STATE)),
        *(StructField(name, DoubleType()) for name in MEASURE_COLUMNS),
        StructField(ZONE, LongType()),
        *(StructField(name, DoubleType()) for name in COORDINATE_COLUMNS),
        StructField(DATE, TimestampNTZType()),
        *(StructField(name, IntegerType()) for name in FLAG_COLUMNS),
    ]
)
LISTING_SCHEMA = StructType(
    [*UNPRICED_LISTING_SCHEMA, StructField(PRICE, DoubleType())]
)
FEED_EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *LISTING_SCHEMA,
    ]
)
CSV_RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("file_name", StringType()),
        StructField("csv_text", StringType()),
    ]
)
ESTIMATE_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        StructField("model", StringType()),
        StructField("target", DoubleType()),
    ]
)
STOP_WORD_SCHEMA = StructType([StructField("word", StringType())])
