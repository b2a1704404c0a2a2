"""Key columns used for joins and grouping throughout the library."""

MARKET_KEY = ("origin", "dest")
METRO_PAIR_KEY = ("origin_metro", "dest_metro")
AIRPORT_PAIR_KEY = ("airport_x", "airport_y")
FACT_KEY = ("origin", "dest", "carrier", "miles")
PERIOD_KEY = ("period_year", "period_quarter")
RECORD_COLUMNS = (
    "ticket_year",
    "ticket_quarter",
    "origin",
    "dest",
    "carrier",
    "passengers",
    "market_fare",
    "miles",
)
