"""Schemas and column groups for flight records and the tables derived from them."""

# The 29 columns of an on-time performance record, in the order of the yearly files.
FLIGHT_TYPES = {
    "Year": "int",
    "Month": "int",
    "DayofMonth": "int",
    "DayOfWeek": "int",
    "DepTime": "int",
    "CRSDepTime": "int",
    "ArrTime": "int",
    "CRSArrTime": "int",
    "UniqueCarrier": "string",
    "FlightNum": "int",
    "TailNum": "string",
    "ActualElapsedTime": "int",
    "CRSElapsedTime": "int",
    "AirTime": "int",
    "ArrDelay": "int",
    "DepDelay": "int",
    "Origin": "string",
    "Dest": "string",
    "Distance": "int",
    "TaxiIn": "int",
    "TaxiOut": "int",
    "Cancelled": "int",
    "CancellationCode": "string",
    "Diverted": "int",
    "CarrierDelay": "int",
    "WeatherDelay": "int",
    "NASDelay": "int",
    "SecurityDelay": "int",
    "LateAircraftDelay": "int",
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)
INTEGER_COLUMNS = tuple(
    column for column, sql_type in FLIGHT_TYPES.items() if sql_type == "int"
)

# Parquet flight tables store the flight number as a 64-bit integer.
STORED_FLIGHT_TYPES = FLIGHT_TYPES | {"FlightNum": "bigint"}

FLIGHT_DATE = ("Year", "Month", "DayofMonth")

# Columns that identify a flight in reports.
FLIGHT_KEY = (*FLIGHT_DATE, "UniqueCarrier", "FlightNum")

ROUTE = ("Origin", "Dest")
CODE_COLUMNS = ("UniqueCarrier", "Origin", "Dest")
LABEL = "ArrDelay"

# Known only once the aircraft has landed, so they would leak the label into a model.
POST_LANDING_COLUMNS = (
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "TaxiIn",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

# Columns of the enriched table: calendar, aircraft, schedule, both airports, then actual times and delays.
ENRICHED_COLUMNS = (
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "IsWeekend",
    "DepHour",
    "UniqueCarrier",
    "Distance",
    "PlaneManufacturer",
    "PlaneAge",
    "CRSDepTime",
    "CRSArrTime",
    "CRSElapsedTime",
    "Origin",
    "Origin_City",
    "Origin_State",
    "Origin_Lat",
    "Origin_Long",
    "Dest",
    "Dest_City",
    "Dest_State",
    "Dest_Lat",
    "Dest_Long",
    "DepTime",
    "DepDelay",
    "TaxiOut",
    "ArrDelay",
)

# Numeric columns used for outlier detection on training flights.
OUTLIER_MEASURES = (
    "Distance",
    "PlaneAge",
    "CRSElapsedTime",
    "DepDelay",
    "TaxiOut",
    "ArrDelay",
    "Origin_Lat",
    "Origin_Long",
    "Dest_Lat",
    "Dest_Long",
    "DepHour",
)

# Categorical columns considered during feature selection.
CANDIDATE_CATEGORIES = (
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "IsWeekend",
    "DepHour",
    "UniqueCarrier",
    "Origin",
    "Origin_City",
    "Origin_State",
    "Dest",
    "Dest_City",
    "Dest_State",
    "PlaneManufacturer",
)

# Predictors shared by the training and scoring tables, in column order.
PREDICTORS = (
    "Month",
    "DayOfWeek",
    "DepHour",
    "UniqueCarrier",
    "Origin",
    "Dest",
    "PlaneManufacturer",
    "DepDelay",
    "TaxiOut",
    "Distance",
    "PlaneAge",
    "CRSDepTime",
    "CRSArrTime",
)
MODEL_TABLE_COLUMNS = (*PREDICTORS, LABEL)

# Model input features, in feature vector order.
NUMERIC_INPUTS = (
    "Month",
    "DayOfWeek",
    "DepHour",
    "DepDelay",
    "TaxiOut",
    "Distance",
    "PlaneAge",
)
CATEGORICAL_INPUTS = ("UniqueCarrier", "Origin", "Dest", "PlaneManufacturer")

# Numeric inputs available from a flight record without a lookup join.
RECORD_INPUTS = tuple(column for column in NUMERIC_INPUTS if column != "PlaneAge")
