"""Build DataFrames for plotting choropleth maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthroll.functions.formats import format_label, lower_state
from birthroll.functions.measures import narrow_total, min_max_scale, safe_divide
from birthroll.operators.facts import exclude_state, sum_by_name, sum_totals
from birthroll.operators.joins import lookup_join
from birthroll.operators.ranking import add_row_numbers
from birthroll.plans.reports.frequencies import (
    abs_freq_by_state,
    count_and_share,
    rel_freq_by_state,
)
from birthroll.schemas import MAX_STATES, Star
from birthroll.scratch import materialize

SHARE_DECIMALS = 6


def build_count_map(star: Star, outlines: DataFrame, name: str, sex: str) -> DataFrame:
    """Join a name's birth count per state to the state outlines."""
    return join_geometry(
        abs_freq_by_state(star, name, sex), outlines, "total", digits=0
    )


def build_share_map(star: Star, outlines: DataFrame, name: str, sex: str) -> DataFrame:
    """Join a name's share of each state's births to the state outlines."""
    return join_geometry(
        rel_freq_by_state(star, name, sex), outlines, "prop", SHARE_DECIMALS
    )


def join_geometry(
    by_state: DataFrame, outlines: DataFrame, measure: str, digits: int
) -> DataFrame:
    """Join each vertex to its state's ``measure``, with a ``fill`` from 0 to 1 and ``legend`` text.

    ``by_state`` must have one row per state. States without an outline are excluded so they do not
    affect the colour scale. Rows are sorted by ``vertex_no``, the drawing order.
    """
    vertices = outlines.select(
        "vertex_no", "ring_id", "lon", "lat", F.col("region_name").alias("state")
    )
    matched_states = by_state.join(
        vertices.select("state").distinct(), "state", "left_semi"
    )
    styled_states = matched_states.withColumns(
        {
            "fill": min_max_scale(F.col(measure).cast("double"), Window.partitionBy()),
            "legend": format_label(F.col(measure), digits),
        }
    )
    joined = vertices.join(styled_states, "state", "left")
    return joined.select(*vertices.columns, measure, "fill", "legend").orderBy(
        "vertex_no"
    )


def build_polygon_layer(
    star: Star, outlines: DataFrame, name: str, sex: str
) -> DataFrame:
    """Return one row per polygon, in ``draw_order``, with its vertices, birth count and share."""
    vertices = F.sort_array(F.collect_list(F.struct("vertex_no", "lon", "lat"))).alias(
        "vertices"
    )
    rings = outlines.groupBy("ring_id", F.col("region_name").alias("state")).agg(
        vertices
    )
    joined = rings.join(count_and_share(star, name, sex), "state", "left")
    return add_row_numbers(
        joined, [F.col("vertices")[0]["vertex_no"]], "draw_order"
    ).select(
        "ring_id",
        "state",
        F.col("draw_order").cast("int"),
        F.col("vertices.lon").alias("lons"),
        F.col("vertices.lat").alias("lats"),
        narrow_total(F.col("total")).alias("total"),
        "prop",
    )


def build_all_name_maps(star: Star, outlines: DataFrame) -> DataFrame:
    """Compute count and share map values per name, sex and state, without vertex geometry."""
    regions = outlines.select("region_name").distinct()
    states = star.states.join(
        regions, lower_state(F.col("st_name")) == F.col("region_name"), "left"
    ).select("st_abbr", F.col("region_name").isNotNull().alias("drawn"))
    facts = exclude_state(star.registries)
    all_births = sum_totals(facts, "sex_code", "st_abbr").withColumnRenamed(
        "total", "all_births"
    )
    state_totals = materialize(all_births.join(states, "st_abbr"))

    name_totals = sum_by_name(facts, star.names, "sex_code", "st_abbr")
    joined = lookup_join(
        name_totals,
        state_totals,
        ["sex_code", "st_abbr"],
        "inner",
        usual_rows=MAX_STATES,
    )
    shares = joined.withColumn("prop", safe_divide(F.col("total"), F.col("all_births")))
    name_window = Window.partitionBy("nm_code", "sex_code")
    fill_columns = [
        min_max_scale(F.when(F.col("drawn"), F.col(measure)), name_window).alias(
            f"{measure}_fill"
        )
        for measure in ("total", "prop")
    ]
    return shares.select(
        "nm_label", "sex_code", "st_abbr", "total", "prop", *fill_columns
    )
