"""Entity resolution for port names, since reports grouped by name count each spelling separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, struct, trim, when

from tarnhouse.operators.relational import filter_not_null
from tarnhouse.operators.series import PORT_KEY
from tarnhouse.operators.skew import with_group_aggregates
from tarnhouse.runtime.scratch import materialize


def resolve_port_names(raw_crossings: DataFrame) -> DataFrame:
    """Map each (name, state) variant of a port code to its canonical ``usual_name`` and ``usual_state``.

    The canonical pair is the most frequent one without nulls. ``verdict`` classifies each variant:
    ``usual`` for an exact match; ``incomplete`` if the name or state is null; ``respelt`` if only case, padding,
    accents or Unicode form differ; otherwise ``conflict``, which suggests a wrong code or a renamed port.
    """
    counts = (
        filter_not_null(raw_crossings, "port_code")
        .groupBy("port_code", *PORT_KEY)
        .agg(count("*").alias("row_count"))
    )
    is_complete = col("port_name").isNotNull() & col("state").isNotNull()
    canonical = F.min(when(is_complete, struct(-col("row_count"), *PORT_KEY)))
    variants = with_group_aggregates(
        materialize(counts, "port-spellings"),
        ["port_code"],
        usual_name=canonical["port_name"],
        usual_state=canonical["state"],
    )
    match_status = (
        when(~is_complete, "incomplete")
        .when(
            (col("port_name") == col("usual_name"))
            & (col("state") == col("usual_state")),
            "usual",
        )
        .when(
            _normalized_names_match("port_name", "usual_name")
            & _normalized_names_match("state", "usual_state"),
            "respelt",
        )
        .otherwise("conflict")
    )
    return variants.select(
        "port_code",
        *PORT_KEY,
        "usual_name",
        "usual_state",
        match_status.alias("verdict"),
        "row_count"
    )


def _normalized_names_match(left_column: str, right_column: str) -> Column:
    left, right = (
        collate(trim(column), "UNICODE_CI_AI") for column in (left_column, right_column)
    )
    return left == right
