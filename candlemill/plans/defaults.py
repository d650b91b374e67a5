"""Default dates for the named queries, fixed so that results are reproducible."""

import datetime as dt

AS_OF = dt.date(2025, 6, 27)
TRAINING_CUTOFF = dt.date(2025, 1, 1)
