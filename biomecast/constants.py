"""Fixed vocabularies and default parameters of the biome reconstruction."""

from __future__ import annotations

# The ten biome codes in reporting order (tundra first, cold deciduous forest last).
BIOMES: tuple[str, ...] = (
    "TUND", "DESE", "STEP", "TENW", "XRTW", "TDBF", "CMXF", "CONF", "WTMF", "CODF",
)

# Source vegetation labels and the biome code each one is recoded to.
# Matching is exact: case and surrounding blanks matter. Two labels share CMXF.
LABEL_TO_CODE: dict[str, str] = {
    "tundra": "TUND",
    "desert": "DESE",
    "steppe": "STEP",
    "temperate evergreen needleleaf open woodland": "TENW",
    "xerophytic woods/scrub": "XRTW",
    "temperate deciduous broadleaf forest": "TDBF",
    "cool mixed forest": "CMXF",
    "cool evergreen needleleaf forest": "CMXF",
    "cold evergreen needleleaf forest": "CONF",
    "warm-temperate evergreen and mixed forest": "WTMF",
    "cold deciduous forest": "CODF",
}

# Label that marks a modern sample without a usable vegetation label.
NOT_APPLICABLE = "not applicable"

# Biomes counted as forest in the forest-share trends (warm-temperate mixed is not).
FOREST_BIOMES: tuple[str, ...] = ("TDBF", "CMXF", "CONF", "CODF")

# Label of a fossil sample whose best score does not clear its biome's threshold.
NO_ANALOGUE = "NONA"

# Study region, exclusive bounds, no longitude wrap.
REGION = {"lon_min": -10.0, "lon_max": 200.0, "lat_min": 15.0, "lat_max": 75.0}

# Radius of the sphere on which distances between places are measured.
EARTH_RADIUS_KM = 6371.0

# Model parameters.
EPSILON = 0.5           # added to a profile's spread before dividing
SCALE = 100.0           # similarity = exp(-distance / SCALE)
SUPPORT_MINIMUM = 10    # training samples of a biome that must hold a taxon
TRAIN_FRACTION = 0.7    # share of each biome's candidates used for training
SPLIT_SEED = 254        # seed text of the split's hash key
N2_MINIMUM = 2.0        # smallest Hill N2 a sample needs to be a candidate
SCORE_DIGITS = 9        # scores are rounded to this many decimals before comparing
MAX_AGE = 12000.0       # youngest cut-off of the fossil reconstruction, years BP

# Sliding bins: centres 0..12000 by 100, each [c - 100, c + 100).
BIN_WIDTH = 200.0
BIN_STEP = 100.0
BIN_FIRST = 0.0
BIN_LAST = 12000.0

# Time slices: centres 12000..0 by 1000, each [c - 150, c + 150].
SLICE_STEP = 1000.0
SLICE_HALF_WIDTH = 150.0
SLICE_FIRST = 0.0
SLICE_LAST = 12000.0

# Dating table conventions.
MISSING_AGE_CODES: tuple[float, ...] = (-777777.0, -888888.0, -999999.0)
HIATUS_PATTERN = "hiatus|Hiatus"
NOT_GIVEN_PATTERN = "not given"
RADIOCARBON_PATTERN = "carbon|AMS|Counting|counting"

# Age-model scenario sweep defaults: accumulation rates 5..95 by 10,
# section thickness 10..100 by 5, at most 210 scenarios per entity.
SCENARIO_ACC = (5.0, 100.0, 10.0)
SCENARIO_THICK = (10.0, 100.0, 5.0)
MAX_SCENARIOS = 210

# Raster display breaks; intervals are right-closed and the first includes 0.
DISPLAY_BREAKS: tuple[int, ...] = (
    0, 1, 2, 3, 4, 7, 8, 9, 13, 14, 15, 16, 17, 18, 19, 20, 22, 27, 28, 30, 31, 32,
)

# Study rectangle used to clip land polygons for display (bounds included).
CLIP_EXTENT = {"x_min": -10.0, "x_max": 200.0, "y_min": 15.0, "y_max": 75.0}

# Factors by which the finest biome raster is coarsened.
COARSEN_FACTORS: tuple[int, ...] = (10, 20)

# Number of top taxa reported per biome.
TOP_TAXA = 25

# Number of grid points of a kernel density curve.
DENSITY_POINTS = 512

# Number of equal-width bins of the Hill N2 histogram.
HISTOGRAM_BINS = 100

# Colours of the biomes on exported maps.
BIOME_COLOURS: dict[str, str] = {
    "XRTW": "#E6706E", "STEP": "#FAD272", "DESE": "#F7FFCA", "TDBF": "#FFC0CB", "TENW": "#8FB83E",
    "CODF": "#58D68D", "CMXF": "#A2D9CE", "CONF": "#239B56", "WTMF": "#CCCCFF", "TUND": "#DFFF00",
}
