"""Explicit schemas for all input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()


def make_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# Listings. Amounts are in whole rupees, area is in square feet and bhk is the number of bedrooms.

LISTING = make_schema(
    source=TEXT,
    locality=TEXT,
    city=TEXT,
    bhk=INT,
    price=LONG,
    price_unit=TEXT,
    deposit=LONG,
    area_sqft=DOUBLE,
    floor=DOUBLE,
    total_floors=INT,
    furnishing=TEXT,
    url=TEXT,
    scraped_locality=TEXT,
    lat=DOUBLE,
    lng=DOUBLE,
    location_exact=BOOLEAN,
)
RAW_LISTINGS = make_schema(make_schema(listing_id=LONG), LISTING, scraped_at=TIME)
EXTRACTED_LISTINGS = make_schema(make_schema(page_id=LONG, city_slug=TEXT), LISTING)
CLEAN_LISTINGS = make_schema(
    drop_fields(RAW_LISTINGS, "deposit", "total_floors", "scraped_at"),
    floor_missing=INT,
    rent_per_sqft=DOUBLE,
    metro_km=DOUBLE,
)
LOCALITIES = make_schema(
    locality=TEXT,
    n_listings=LONG,
    median_rent=DOUBLE,
    median_rent_per_sqft=DOUBLE,
    avg_metro_km=DOUBLE,
    tier=TEXT,
)
FLATS = make_schema(
    flat_id=LONG,
    listing_id=LONG,
    city=TEXT,
    locality=TEXT,
    tier=TEXT,
    bhk=INT,
    area_sqft=DOUBLE,
    price=LONG,
    rent_per_sqft=DOUBLE,
    lat=DOUBLE,
    lng=DOUBLE,
    metro_km=DOUBLE,
    n_sightings=LONG,
    n_sources=LONG,
    best_price=LONG,
    best_source=TEXT,
    first_seen=TIME,
    last_seen=TIME,
)
CLEANING_LOG = make_schema(
    step_no=INT,
    step=TEXT,
    rows_in=LONG,
    rows_out=LONG,
    n_null=LONG,
    n_out_of_band=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
    fill_value=DOUBLE,
)

# Crawl output.

PAGES = make_schema(
    page_id=LONG, city_slug=TEXT, page_no=INT, fetched_at=TIME, html=TEXT
)
LISTING_TEXTS = make_schema(text_id=LONG, price_text=TEXT, description=TEXT)
CSV_LINES = make_schema(line_id=LONG, file_name=TEXT, line_no=INT, line=TEXT)
CITIES = make_schema(city_slug=TEXT, city=TEXT)

# Map layers and their manually maintained lookup tables.

MAP_ELEMENTS = make_schema(
    pos=LONG,
    type=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    tags=MapType(TEXT, TEXT),
    members=ArrayType(
        make_schema(type=TEXT, geometry=ArrayType(make_schema(lat=DOUBLE, lon=DOUBLE)))
    ),
)
STATIONS = make_schema(
    station_id=LONG,
    city_slug=TEXT,
    name=TEXT,
    lat=DOUBLE,
    lng=DOUBLE,
    lines=ArrayType(TEXT),
    is_interchange=BOOLEAN,
)
TRANSIT_CITIES = make_schema(
    city_slug=TEXT,
    network_pattern=TEXT,
    south=DOUBLE,
    west=DOUBLE,
    north=DOUBLE,
    east=DOUBLE,
)
LINE_FACTS = make_schema(
    city_slug=TEXT, ref=TEXT, name=TEXT, color=TEXT, status=TEXT, open_year=INT
)
WARDS = make_schema(ward_id=LONG, city_slug=TEXT, name=TEXT, geometry=TEXT)
WARD_RISK = make_schema(
    lookup_order=LONG, city_slug=TEXT, ward=TEXT, risk=TEXT, label=TEXT, notes=TEXT
)
RISK_LEVELS = make_schema(risk=TEXT, severity_order=LONG, color=TEXT, label=TEXT)

# The rent model and its exports.

MODEL_TERMS = make_schema(
    feature=TEXT,
    variable=TEXT,
    level=TEXT,
    mean=DOUBLE,
    scale=DOUBLE,
    coef_log=DOUBLE,
    fill=DOUBLE,
)
MODEL_LOCALITIES = drop_fields(LOCALITIES, "median_rent", "avg_metro_km")
DECISIONS = make_schema(
    listing_id=LONG,
    fold=INT,
    locality=TEXT,
    tier=TEXT,
    bhk=INT,
    area_sqft=DOUBLE,
    furnishing=TEXT,
    floor=DOUBLE,
    metro_km=DOUBLE,
    lat=DOUBLE,
    lng=DOUBLE,
    actual_rent=LONG,
    predicted_rent=LONG,
    error=LONG,
    pct_error=DOUBLE,
    abs_pct_error=DOUBLE,
    solo_locality=INT,
    pricing_flag=TEXT,
    median_rent=DOUBLE,
    median_rent_per_sqft=DOUBLE,
)
LOCALITY_RANKING = make_schema(LOCALITIES, psf_rank=LONG)
PRICE_DRIVERS = make_schema(
    feature=TEXT, coef_log=DOUBLE, effect_pct=DOUBLE, effect_label=TEXT, place=INT
)
KPIS = make_schema(metric=TEXT, value=DOUBLE)

INPUT_TABLES = {
    "raw_listings": RAW_LISTINGS,
    "listing_pages": PAGES,
    "listing_texts": LISTING_TEXTS,
    "listing_csv_lines": CSV_LINES,
    "cities": CITIES,
    "osm_elements": MAP_ELEMENTS,
    "metro_stations": STATIONS,
    "transit_cities": TRANSIT_CITIES,
    "line_meta": LINE_FACTS,
    "wards": WARDS,
    "ward_risk": WARD_RISK,
    "risk_levels": RISK_LEVELS,
}
