"""Column lists shared by the jobs, so every table keeps one shape."""

# Facts: the latest counts of one place on one report day.
FACT_COLUMNS = [
    "location_key", "country", "state", "city", "report_date",
    "confirmed", "deaths", "recovered", "active", "seq",
]
PLACE = ["country", "state", "city"]
PLACE_DAY = PLACE + ["report_date"]
COUNTS = ["confirmed", "deaths", "recovered", "active"]

# Search document, as the index stores it (names upper case, DEATH singular).
DOC_COLUMNS = [
    "DATE", "COUNTRY", "STATE", "CITY", "CONFIRMED", "DEATH", "RECOVERED", "ACTIVE",
]

# Families of the stored key-value table and the document field each feeds.
CELL_FAMILIES = {
    "Confirmed": "CONFIRMED",
    "Death": "DEATH",
    "Recovered": "RECOVERED",
    "Active": "ACTIVE",
}

FACTS_DDL = (
    "location_key string, country string, state string, city string, "
    "report_date date, confirmed bigint, deaths bigint, recovered bigint, "
    "active bigint, seq bigint"
)

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

DEFAULT_TABLE = "covid19"
DEFAULT_TOPIC = "daily-reports"
