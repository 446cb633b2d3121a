"""State centres and adjacency, derived from the state outlines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.formats import lower_state
from birthroll.operators.state_index import StateIndex, members_matrix
from birthroll.operators.vectors import sum_arrays


def get_state_vertices(states: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return ``(st_abbr, lon, lat)`` for the vertices of every state that has an outline."""
    state_outlines = outlines.join(
        states, F.col("region_name") == lower_state(F.col("st_name"))
    )
    return state_outlines.select("st_abbr", "lon", "lat")


def compute_state_centres(states: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return ``(st_abbr, lon, lat)`` for the centre of the bounding box of all a state's rings."""
    midpoints = [
        ((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in ("lon", "lat")
    ]
    return get_state_vertices(states, outlines).groupBy("st_abbr").agg(*midpoints)


class StateAdjacency:
    """A symmetric adjacency matrix (``neighbours``) and a mask of states with outlines (``drawn``).

    Both are indexed by state number. Adjacent states share at least two vertices; states that meet
    at a corner share only one.
    """

    def __init__(
        self, index: StateIndex, states: DataFrame, outlines: DataFrame
    ) -> None:
        n_states = len(index)
        vertices = index.number(get_state_vertices(states, outlines))
        states_by_vertex = vertices.groupBy("lon", "lat").agg(
            index.members().alias("states")
        )

        def count_shared_vertices(batch) -> np.ndarray:
            incidence = members_matrix(batch["states"], n_states).astype(float)
            return incidence.T @ incidence

        shared_vertex_counts = sum_arrays(
            states_by_vertex, count_shared_vertices, (n_states, n_states)
        )
        self.drawn = shared_vertex_counts.diagonal() > 0
        self.neighbours = (shared_vertex_counts >= 2) & ~np.eye(n_states, dtype=bool)
