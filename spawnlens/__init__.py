"""spawnlens: a Spark-native report engine for salmon spawning field surveys.

Survey visits, live-fish sightings, carcass finds and observer rosters are
loaded as DataFrames, cleaned, joined and counted under the survey's entry-form
rules, and published as per-survey, per-species yearly summaries, detail
tables, backups and extracts. See ``spawnlens.plans.runs`` for every query.
"""

__version__ = "0.1.0"
