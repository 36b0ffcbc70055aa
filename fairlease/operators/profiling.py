"""Data profiling summaries and data quality checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
)

from fairlease.functions.numbers import floor_divide, divide_half_even
from fairlease.functions.text import label, normalize_place_name
from fairlease.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_price_and_area,
    with_reject_reason,
)
from fairlease.operators.localities import TIERS
from fairlease.operators.proximity import usable_stations
from fairlease.schemas import DOUBLE, TEXT

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
_DISTINCT_SKETCH_BITS = 15


def null_profile(rows: DataFrame) -> DataFrame:
    """Count the null, NaN and empty-string values in each column, highest count first."""
    extra_checks_by_type = {TEXT: " or `{0}` = ''", DOUBLE: " or isnan(`{0}`)"}
    missing_count_exprs = [
        (
            "count_if(`{0}` is null"
            + extra_checks_by_type.get(field.dataType, "")
            + ") as `{0}`"
        ).format(field.name)
        for field in rows.schema
    ]
    counts = rows.selectExpr("nullif(count(*), 0) as _rows", *missing_count_exprs)
    null_pct = divide_half_even("100 * n_missing", "_rows").cast("int")
    return (
        counts.unpivot("_rows", None, "column_name", "n_missing")
        .select("column_name", "n_missing", null_pct.alias("null_pct"))
        .orderBy(desc("null_pct"), desc("n_missing"), "column_name")
    )


def price_aggregates() -> list[Column]:
    """Return min, max and mean price aggregates that ignore null and 0. The mean is rounded down."""
    price_sql = "nullif(price, 0)"
    return [
        expr(f"min({price_sql}) as min_price"),
        expr(f"max({price_sql}) as max_price"),
        floor_divide(
            f"sum(cast({price_sql} as decimal(28)))", f"count({price_sql})"
        ).alias("avg_price"),
    ]


def price_summary(raw: DataFrame, group_col: str = "city") -> DataFrame:
    """Return the count, range and mean of the non-zero asking prices per group."""
    return (
        raw.filter("price != 0")
        .groupBy(group_col)
        .agg(expr("count(*) as n_priced"), *price_aggregates())
    )


def bedroom_mix(raw: DataFrame, group_col: str = "city") -> DataFrame:
    """Count listings per group and number of bedrooms, labelling null or 0 as "?"."""
    counts = raw.groupBy(group_col, expr("nullif(bhk, 0) as bhk")).agg(
        expr("count(*) as n")
    )
    return counts.selectExpr(
        group_col, "coalesce(string(bhk), '?') as bhk_label", "n"
    ).orderBy(group_col, "bhk_label")


def furnishing_counts(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count listings per normalised furnishing label after the price and area filters, most frequent first."""
    raw_counts = filter_price_and_area(raw, rules).groupBy("furnishing").count()
    label_counts = raw_counts.groupBy(label("furnishing").alias("furnishing")).agg(
        expr("sum(count) as n")
    )
    return label_counts.filter("furnishing is not null").orderBy(
        desc("n"), "furnishing"
    )


def daily_crawl_stats(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return row counts, reject counts and price stats per city and day. Supports batch and streaming input."""
    return (
        with_reject_reason(raw, rules)
        .groupBy("city", expr("date(scraped_at) as crawl_day"))
        .agg(
            expr("count(*) as n_rows"),
            expr("count(reason) as n_rejected"),
            *price_aggregates(),
        )
    )


def dataset_summary(
    raw: DataFrame, stations: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row of exact listing, locality and station counts."""
    raw_locality_counts = (
        with_reject_reason(raw, rules)
        .groupBy("locality")
        .agg(
            expr("count(*) as raw"),
            expr("count(rent_per_sqft) as rated"),
            expr("count_if(reason is null) as clean"),
        )
    )
    locality_counts = raw_locality_counts.groupBy(
        normalize_place_name("locality").alias("locality")
    ).agg(*[expr(f"sum({stage}) as {stage}") for stage in ("raw", "rated", "clean")])
    return locality_counts.selectExpr(
        "coalesce(sum(raw), 0) as n_raw",
        "coalesce(sum(clean), 0) as n_listings",
        "count_if(locality is not null and rated > 0) as n_localities_seen",
        "count_if(locality is not null and clean > 0) as n_localities",
        "count_if(locality is not null and clean = 1) as n_solo",
    ).withColumn(
        "n_stations", usable_stations(stations).selectExpr("count(*)").scalar()
    )


def source_coverage(raw: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct URL and locality counts per city and source."""
    normalized = raw.withColumns(
        {"url": expr("nullif(url, '')"), "locality": normalize_place_name("locality")}
    )
    return normalized.groupBy("city", "source").agg(
        expr("count(*) as n_rows"),
        _estimate_distinct("url").alias("n_urls"),
        _estimate_distinct("locality").alias("n_localities"),
    )


def table_counts(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its name and row count, ``n_rows``."""
    counts = [
        rows.select(lit(table_name).alias(name_col), expr("count(*) as n_rows"))
        for table_name, rows in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def check_listings(
    listings: DataFrame, localities: DataFrame, dataset: str
) -> DataFrame:
    """Count violations of the listing constraints: unique id, non-null price and known locality."""
    id_checks = listings.selectExpr(
        "count(*) as n_rows", "count(*) - count(distinct listing_id) as id_unique"
    )
    # Pre-aggregate to one row per locality so that hot keys cannot skew the join.
    locality_counts = listings.groupBy("locality").agg(
        expr("count(*) as n"), expr("count_if(price is null) as unpriced")
    )
    known_localities = localities.selectExpr("locality", "true as listed").distinct()
    value_checks = locality_counts.join(
        known_localities, "locality", "left"
    ).selectExpr(
        "sum(n) as n_rows",
        "sum(unpriced) as price_not_null",
        "sum(if(locality is not null and listed is null, n, 0)) as locality_known",
    )
    return _unpivot_violations(id_checks, dataset).union(
        _unpivot_violations(value_checks, dataset)
    )


def check_localities(
    localities: DataFrame, allowed_tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Count violations of the locality constraints: unique name, non-null listing count and allowed tier."""
    counts = localities.select(
        expr("count(*) as n_rows"),
        expr("count(*) - count(distinct locality) as locality_unique"),
        expr("count_if(n_listings is null) as n_listings_not_null"),
        count_if(~col("tier").isin(*allowed_tiers)).alias("tier_allowed"),
    )
    return _unpivot_violations(counts, "localities")


def _unpivot_violations(counts: DataFrame, dataset: str) -> DataFrame:
    """Unpivot a single row with ``n_rows`` and one column per rule into one row per rule."""
    violations = counts.fillna(0).unpivot("n_rows", None, "rule", "n_violations")
    return violations.select(
        lit(dataset).alias("dataset"), "rule", "n_rows", "n_violations"
    )


def _estimate_distinct(column: str) -> Column:
    # Union the sketch with itself to make the estimate independent of input order, so duplicates cannot change it.
    sketch = hll_sketch_agg(column, _DISTINCT_SKETCH_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))
