"""Data quality profiling of crossing counts before downstream use."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnan,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tarnhouse.functions.dates import (
    CROSSING_DATE_FORMATS,
    SHORT_MONTH,
    parse_date,
    parse_date_any,
)
from tarnhouse.functions.places import parse_point

POINT_TOLERANCE_DEGREES = 0.0001


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and top value frequency.

    All columns are profiled in one scan and one shuffle. Each cell is unpivoted into a row with one column
    per data type, so values keep their type and numbers are compared numerically.
    """
    columns_by_type = {
        data_type: f"slot_{n}"
        for n, data_type in enumerate({f.dataType: None for f in df.schema})
    }

    def build_cell_struct(index: int, field: StructField) -> Column:
        values = (
            (
                df[index] if data_type == field.dataType else lit(None).cast(data_type)
            ).alias(column)
            for data_type, column in columns_by_type.items()
        )
        return struct(
            lit(index).alias("index"), df[index].isNull().alias("is_null"), *values
        )

    unpivoted = df.select(
        inline(
            array(
                *(
                    build_cell_struct(index, field)
                    for index, field in enumerate(df.schema)
                )
            )
        )
    )
    non_null_frequency = when(~col("is_null"), col("count"))
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(col("is_null"), col("count"))),
        "distinct_count": count(non_null_frequency),
        "top_count": F.max(non_null_frequency),
    }
    frequencies = unpivoted.groupBy(*unpivoted.columns).count()
    profile = frequencies.groupBy("index").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    column_names = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "index", "column_name"
    )
    return column_names.join(profile, "index", "left").drop("index").fillna(0)


def profile_date_formats(raw_crossings: DataFrame) -> DataFrame:
    """Count the rows in each date format, including abbreviated month names, which cleaning rejects."""
    date_text = col("date_text")
    date_formats = (*CROSSING_DATE_FORMATS, SHORT_MONTH)
    detected_format = coalesce(
        when(date_text.isNull(), "missing"),
        *(when(parse_date(date_text, fmt).isNotNull(), fmt) for fmt in date_formats),
        lit("unreadable"),
    )
    # Aggregate first so that each distinct string is parsed only once.
    date_counts = (
        raw_crossings.groupBy(date_text)
        .count()
        .withColumn("date", parse_date_any(date_text, date_formats))
    )
    format_counts = date_counts.groupBy(detected_format.alias("spelling")).agg(
        F.sum("count").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    # This unpartitioned window has one row per format, so six at most.
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return format_counts.select(
        "spelling", "row_count", share.alias("share"), "first_date", "last_date"
    )


def point_coordinate_check(
    raw_crossings: DataFrame, tolerance: float = POINT_TOLERANCE_DEGREES
) -> DataFrame:
    """Count each port's rows by whether their point and coordinates match, differ or are missing."""
    locations = raw_crossings.groupBy(
        "port_name", "state", "latitude", "longitude", "point_text"
    ).count()
    latitude, longitude = parse_point(col("point_text"))
    has_point = latitude.isNotNull()
    has_coordinates = _is_number(col("latitude")) & _is_number(col("longitude"))
    within_tolerance = (
        greatest(F.abs(latitude - col("latitude")), F.abs(longitude - col("longitude")))
        <= tolerance
    )
    match_status = (
        when(
            has_point & has_coordinates,
            when(within_tolerance, "same").otherwise("different"),
        )
        .when(has_point, "point_only")
        .when(has_coordinates, "coordinates_only")
        .otherwise("neither")
    )
    return locations.groupBy("port_name", "state", match_status.alias("verdict")).agg(
        F.sum("count").alias("row_count")
    )


def find_duplicate_crossing_reports(crossings: DataFrame) -> DataFrame:
    """Find cleaned counts reported more than once. ``excess_total`` is the overcount from identical values."""
    keys = ("port_name", "state", "measure", "date")
    value_counts = crossings.groupBy(*keys, "value").count()
    reports = value_counts.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        count("value").alias("distinct_values"),
        F.sum(zeroifnull("value") * (col("count") - 1)).alias("excess_total"),
    )
    return reports.filter(col("row_count") > 1)


def _is_number(value: Column) -> Column:
    return value.isNotNull() & ~isnan(value)
