"""Default settings for running the predefined queries on a data directory."""

from datetime import datetime

# The as-of timestamp used for report lookback windows and for naming new model versions.
REPORT_TIME = datetime(2024, 1, 31)

# Artifact table paths: the served network, the same network with a stale vocabulary, and the served linear model.
NETWORK = "models/network"
STALE_NETWORK = "models/network_stale"
SERVED_MODEL = "models/served"

# Model names in the output log.
BASELINE, CHALLENGER = "baseline", "challenger"

# Directory where new model versions are saved.
CANDIDATE_DIR = "models/candidates"
