"""Geographic metrics per name: lift, origin, centre, spatial autocorrelation and regions.

Each group holds one name's totals per state, so its size is bounded by the number of states.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthroll.functions.feed import is_valid_sex_code
from birthroll.functions.measures import exact_fraction_key
from birthroll.operators.facts import (
    get_births,
    join_states,
    get_state_births,
    sum_by_name,
    sum_totals,
)
from birthroll.operators.ranking import top_n_per_group
from birthroll.operators.state_index import StateIndex, state_profiles
from birthroll.operators.vectors import dense_matrix, divide_or_zero, map_batches
from birthroll.plans.geography.outlines import StateAdjacency, compute_state_centres
from birthroll.schemas import SEXES, Star
from birthroll.scratch import checkpoint, materialize

_NAME_KEY_COLUMNS = ("nm_code", "nm_label", "sex_code")


def find_distinctive_names(star: Star, n: int, min_total: int) -> DataFrame:
    """Return the top ``n`` names per state and sex by lift (share in the state / overall share)."""
    totals = sum_by_name(get_state_births(star), star.names, "sex_code", "st_abbr")
    state_shares = sum_totals(totals, "sex_code", "st_abbr").select(
        "sex_code",
        "st_abbr",
        (F.col("total") / F.sum("total").over(Window.partitionBy("sex_code"))).alias(
            "state_share"
        ),
    )
    name_total = F.sum("total").over(Window.partitionBy("nm_code", "sex_code"))
    candidates = totals.withColumn("everywhere", name_total).filter(
        F.col("total") >= min_total
    )
    # Within a state, lift is proportional to that state's fraction of the name's births.
    order_by = [
        exact_fraction_key(F.col("total"), F.col("everywhere")).desc(),
        "nm_label",
    ]
    top_names = top_n_per_group(candidates, ["st_abbr", "sex_code"], order_by, n)
    lift = F.col("total") / F.col("everywhere") / F.col("state_share")
    return top_names.join(state_shares, ["st_abbr", "sex_code"]).select(
        "st_abbr", "sex_code", "place", "nm_label", "total", lift.alias("lift")
    )


def spread(star: Star) -> DataFrame:
    """Return the origin state of each name and sex, and how quickly other states adopted it."""
    yearly_totals = sum_by_name(
        get_state_births(star), star.names, "sex_code", "st_abbr", "yob"
    )
    adoptions = yearly_totals.groupBy(*_NAME_KEY_COLUMNS, "st_abbr").agg(
        F.min("yob").alias("yob"), F.min_by("total", "yob").alias("total")
    )
    window = Window.partitionBy("nm_code", "sex_code").orderBy(
        "yob", F.desc("total"), "st_abbr"
    )
    ranked_adoptions = adoptions.withColumns(
        {
            "turn": F.row_number().over(window),
            "origin_state": F.first("st_abbr").over(window),
            "delay": F.col("yob").cast("int") - F.first("yob").over(window),
        }
    )
    spread_metrics = ranked_adoptions.groupBy(*_NAME_KEY_COLUMNS, "origin_state").agg(
        F.min("yob").alias("first_yob"),
        F.max("turn").alias("n_states"),
        F.max(F.when(F.col("turn") == 10, F.col("delay"))).alias("years_to_ten"),
        F.avg("delay").alias("mean_delay"),
    )
    metric_columns = [
        "first_yob",
        "origin_state",
        "n_states",
        "years_to_ten",
        "mean_delay",
    ]
    return spread_metrics.select("nm_label", "sex_code", *metric_columns)


def compute_weighted_centres(star: Star, outlines: DataFrame) -> DataFrame:
    """Compute the mean of the state centres, weighted by births, per name, sex and decade."""
    births_with_coords = join_states(
        get_births(star), materialize(compute_state_centres(star.states, outlines))
    )
    axes = ("lon", "lat")
    weighted = births_with_coords.withColumns(
        {axis: F.col(axis) * F.col("total") for axis in axes}
    )
    sums = sum_by_name(
        weighted, star.names, "sex_code", "decade", measures=("total", *axes)
    )
    means = [(F.col(axis) / F.col("total")).alias(axis) for axis in axes]
    return sums.select("nm_label", "sex_code", "decade", "total", *means)


def compute_spatial_autocorrelation(star: Star, outlines: DataFrame) -> DataFrame:
    """Compute Moran's I of each name's share of births across the states that have an outline.

    High values indicate regional clustering.
    """
    index = StateIndex(star.states)
    adjacency = StateAdjacency(index, star.states, outlines)
    outlined_states = [
        code for code, has_outline in zip(index.codes, adjacency.drawn) if has_outline
    ]
    is_included = is_valid_sex_code() & F.col("st_abbr").isin(outlined_states)
    profiles = checkpoint(
        state_profiles(
            get_births(star).filter(is_included), star.names, index, "sex_code"
        )
    )

    births_by_sex_state = np.zeros((len(SEXES), len(index)))
    entries = profiles.select("sex_code", F.inline("by_state"))
    for sex, state_idx, total in (
        entries.groupBy("sex_code", "at").sum("value").collect()
    ):
        births_by_sex_state[SEXES.index(sex), state_idx] = total

    def compute_batch_morans_i(batch: pa.RecordBatch) -> dict:
        totals = dense_matrix(batch["by_state"], len(index))
        morans_i = np.full(len(totals), np.nan)
        for sex, state_totals in zip(SEXES, births_by_sex_state):
            row_mask = np.asarray(pc.equal(batch["sex_code"], sex))
            state_mask = state_totals > 0
            neighbours = adjacency.neighbours[np.ix_(state_mask, state_mask)]
            morans_i[row_mask] = _morans_i(
                totals[np.ix_(row_mask, state_mask)] / state_totals[state_mask],
                neighbours,
            )
        return {
            "nm_label": batch["nm_label"],
            "sex_code": batch["sex_code"],
            "n_states": np.count_nonzero(totals, axis=1),
            "morans_i": pa.array(morans_i, mask=np.isnan(morans_i)),
        }

    output_schema = "nm_label string, sex_code string, n_states int, morans_i double"
    return map_batches(profiles, compute_batch_morans_i, output_schema)


def find_contiguous_regions(star: Star, outlines: DataFrame) -> DataFrame:
    """Find the connected components of the states where each name occurs, per sex and decade."""
    index = StateIndex(star.states)
    adjacency = StateAdjacency(index, star.states, outlines)
    profiles = state_profiles(get_births(star), star.names, index, "sex_code", "decade")

    def find_batch_regions(batch: pa.RecordBatch) -> dict:
        totals = dense_matrix(batch["by_state"], len(index), absent=0)
        row_indices, state_indices = np.nonzero(totals)
        component_labels = _label_connected_components(
            totals > 0, adjacency.neighbours
        )[row_indices, state_indices]
        members = pa.table(
            {
                "row": row_indices,
                "first": component_labels,
                "total": totals[row_indices, state_indices],
            }
        )
        regions = members.group_by(["row", "first"], use_threads=False).aggregate(
            [("total", "count"), ("total", "sum")]
        )
        row_idx, first_state_idx, n_states, total = regions.columns
        return {
            **{
                key: batch[key].take(row_idx)
                for key in ("nm_label", "sex_code", "decade")
            },
            "first_state": pa.array(index.codes).take(first_state_idx),
            "n_states": n_states,
            "total": total,
        }

    return map_batches(
        profiles,
        find_batch_regions,
        "nm_label string, sex_code string, decade int, "
        "first_state string, n_states int, total bigint",
    )


def _morans_i(shares: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Compute Moran's I per row of ``shares``; NaN if it is constant or no states are adjacent."""
    if not neighbours.any():
        return np.full(len(shares), np.nan)
    deviations = shares - shares.mean(axis=1, keepdims=True)
    spatial_covariance = (deviations @ neighbours * deviations).sum(
        axis=1
    ) / neighbours.sum()
    ratio = divide_or_zero(spatial_covariance, (deviations**2).mean(axis=1))
    return np.where(np.ptp(shares, axis=1) > 0, ratio, np.nan)


def _label_connected_components(
    present: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Label each row's present states with the lowest state index in their connected component."""
    n_states = present.shape[1]
    present_by_state = np.ascontiguousarray(present.T)
    labels = np.where(
        present_by_state, np.arange(n_states, dtype=np.int16)[:, None], n_states
    )
    while True:
        previous_labels = labels.copy()
        for state in np.flatnonzero(neighbours.any(axis=1)):
            min_neighbour_label = labels[neighbours[state]].min(axis=0)
            np.minimum(
                labels[state],
                min_neighbour_label,
                out=labels[state],
                where=present_by_state[state],
            )
        if np.array_equal(previous_labels, labels):
            return labels.T
