"""panelcraft: indicator-panel analytics on Apache Spark.

An indicator panel records many measures ("series") for many entities over many
years.  It usually arrives as wide sheets with one text column per year.  The
package reshapes such sheets into long observations, attaches entity and series
metadata, separates countries from aggregate entities, cleans non-numeric cells,
scores each value on a direction-aware 0-100 percentile scale and publishes the
results.  Every step is a DataFrame -> DataFrame function, so Catalyst plans the
whole job and the work runs on the executors.
"""

__version__ = "0.1.0"
