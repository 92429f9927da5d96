"""biomecast: pollen counts to biome histories, written as Spark DataFrame jobs.

The library cleans modern and fossil pollen tables, learns a taxon profile per
biome, scores samples by standardised distance to those profiles, calibrates
no-analogue thresholds with ROC cutpoints, evaluates the classifier, and
summarises fossil reconstructions through time. Supporting jobs clean dating
tables for age modelling and turn a categorical biome raster into map layers.

Every public function takes and returns DataFrames; nothing sample-sized is
collected to the driver.
"""

import sys

from pyspark import cloudpickle

from biomecast.constants import BIOMES, FOREST_BIOMES, LABEL_TO_CODE
from biomecast.session import build_session, checkpoint_root, scratch_path

__all__ = [
    "BIOMES",
    "FOREST_BIOMES",
    "LABEL_TO_CODE",
    "build_session",
    "checkpoint_root",
    "scratch_path",
]

# The few per-group Python functions (age models, stream state) run in
# Python workers. Pickling this package's functions by value ships their
# code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
