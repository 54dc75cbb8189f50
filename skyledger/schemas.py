"""Names, keys and schemas of the datasets in the raw, processed and output folders."""

RAW_TABLES = ("airplanes", "airports", "flights", "passengers", "routes", "tickets")

# Raw string columns that hold dates, and those that hold timestamps without a time zone.
DATE_COLUMNS = {
    "airplanes": ("build_date", "maintenance_last_acheck", "maintenance_last_bcheck"),
    "passengers": ("birth_date",),
}
TIME_COLUMNS = {
    "flights": ("departure", "arrival"),
    "tickets": ("departure",),
}

# The business key of each table. The source does not enforce uniqueness.
BUSINESS_KEYS = {
    "airplanes": "aircraft_registration",
    "airports": "iata_code",
    "passengers": "id",
    "routes": "route_code",
    "tickets": "ticket_id",
}

# Composite key of a flight. The flight number alone is reused across dates and legs.
FLIGHT_KEY = ("flight_id", "route_code", "departure")

# Batch jobs infer the schema from the Parquet files; streams need an explicit schema before any file exists.
STREAM_INPUT_SCHEMAS = {
    "flights": """
        flight_id string, flight_leg int, frequency string, route_code string,
        departure string, arrival string, airplane string,
        price_economy decimal(18,2), price_premium decimal(18,2), price_business decimal(18,2)
    """,
    "tickets": """
        ticket_id bigint, passenger_id bigint, flight_id string, route_code string,
        departure timestamp_ntz, class string, seat string, price decimal(18,2),
        airport_tax decimal(18,2), local_tax decimal(18,2), total_amount decimal(18,2)
    """,
}

# Derived columns that enrichment adds when all their input columns are present.
BUSINESS_COLUMNS = {
    "airplanes": (
        "total_seats",
        "has_business_class",
        "has_premium_class",
        "model_family",
    ),
    "airports": ("airport_label", "has_coordinates", "airport_tax_band"),
    "flights": (
        "departure_date",
        "departure_year",
        "departure_month",
        "departure_weekday",
        "departure_hour",
        "is_weekend",
        "scheduled_duration_minutes",
    ),
    "passengers": ("age_years", "age_group", "has_vip_card"),
    "routes": ("distance_band", "flight_hours", "average_speed", "has_parent_route"),
}

CLEAN_SUFFIX = "_clean"
MASTER_TABLE = "master_flight_dashboard"
MASTER_INPUTS = ("flights", "routes", "airplanes", "airports")

# Required columns of each dashboard output.
OUTPUT_COLUMNS = {
    "flights_by_route": (
        "route_code",
        "route_origin",
        "route_destination",
        "total_flights",
        "avg_distance_km",
        "avg_duration_min",
    ),
    "flights_by_continent": ("origin_continent", "total_flights", "total_distance_km"),
    "fleet_usage": ("airplane", "airplane_model", "total_flights", "total_distance_km"),
    "fleet_maintenance": (
        "airplane",
        "airplane_model",
        "airplane_build_date",
        "airplane_maintenance_flight_hours",
        "airplane_total_flight_distance",
        "aircraft_age_years",
    ),
    "revenue_by_route": (
        "route_code",
        "route_origin",
        "route_destination",
        "distance_band",
        "n_tickets",
        "total_revenue",
        "avg_ticket_price",
    ),
    "revenue_by_month": ("year", "month", "n_tickets", "total_revenue"),
    "revenue_by_class": ("class", "n_tickets", "total_revenue", "avg_ticket_price"),
}
REVENUE_OUTPUTS = ("revenue_by_route", "revenue_by_month", "revenue_by_class")
