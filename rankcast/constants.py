"""Domain constants shared by the jobs: positions, stat names, scoring weights and cut-offs.

These values define the fantasy-football rules the engine evaluates. They are plain data so
that every job can take its own copy as a parameter.
"""

from __future__ import annotations

# The four ranked positions (segments), in report order.
SEGMENTS = ("QB", "RB", "WR", "TE")

# Every position a provider record may carry; K and D/ST have no stat panel rows.
PROVIDER_POSITIONS = ("QB", "RB", "WR", "TE", "K", "D/ST")

# Regular and post-season row types of the stat panel.
SEASON_TYPES = ("REG", "POST")

# The nine per-season counting stats that are lagged and forecast.
STATS = (
    "passing_yards",
    "pass_touchdown",
    "interception",
    "rushing_yards",
    "rush_touchdown",
    "receptions",
    "receiving_yards",
    "receiving_touchdown",
    "fumble",
)

# Attributes and rates whose earlier values are model inputs beside those of the stats.
ATTRIBUTES = ("draft_year", "age", "years_exp", "passer_rating", "comp_pct", "ypa", "team_targets_share")

# Yardage stats that get a career-best-to-date column.
YARDAGE_STATS = ("passing_yards", "rushing_yards", "receiving_yards")

# Stats that are counts and may never be negative in a valid panel row.
NON_NEGATIVE_COUNTS = (
    "pass_touchdown",
    "interception",
    "rush_touchdown",
    "receptions",
    "receiving_touchdown",
    "fumble",
)

# Fantasy scoring weights: QB rows use QB_WEIGHTS, every other row DEFAULT_WEIGHTS.
# Listed in the order the points formula adds them up.
QB_WEIGHTS = (
    ("passing_yards", 1, 25),
    ("pass_touchdown", 4, 1),
    ("rushing_yards", 1, 10),
    ("rush_touchdown", 6, 1),
    ("interception", -2, 1),
    ("fumble", -2, 1),
)
DEFAULT_WEIGHTS = (
    ("rushing_yards", 1, 10),
    ("rush_touchdown", 6, 1),
    ("receiving_yards", 1, 10),
    ("receiving_touchdown", 6, 1),
    ("receptions", 1, 1),
    ("fumble", -2, 1),
)

# Forecast targets per segment: the six stats that make up the segment's points.
QB_TARGETS = ("passing_yards", "rushing_yards", "rush_touchdown", "pass_touchdown", "interception", "fumble")
SKILL_TARGETS = ("receiving_yards", "rushing_yards", "rush_touchdown", "receptions", "receiving_touchdown", "fumble")
TARGETS = {"QB": QB_TARGETS, "RB": SKILL_TARGETS, "WR": SKILL_TARGETS, "TE": SKILL_TARGETS}

# How many lines of each position's ranking are evaluated against the outcome.
CUTOFFS = {"QB": 20, "RB": 50, "WR": 60, "TE": 20}

# Cut-offs swept when showing how accuracy changes with list length.
SWEEP_CUTOFFS = (10, 20, 30, 40, 50, 60)

# Valid season range of the stat panel.
FIRST_SEASON = 2006
LAST_SEASON = 2025

# Default as-of season of forecasts and the season whose outcome grades them.
AS_OF = 2024

# Boosted-tree settings of the segment models: 400 rounds, depth 3, rate 0.05, 70% row and
# feature sampling, seed 42.
GBT_PARAMS = {
    "maxIter": 400,
    "maxDepth": 3,
    "stepSize": 0.05,
    "subsamplingRate": 0.7,
    "featureSubsetStrategy": "0.7",
    "maxBins": 64,
    "seed": 42,
}
# One model for all targets of a segment; a split must lower the squared error by 1 or more.
SHARED_TREE_PARAMS = GBT_PARAMS | {"shared": True, "minInfoGain": 1.0}
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42
