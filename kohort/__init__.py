"""kohort: clinical cohort building and survival analysis as Spark DataFrame operators.

Raw hospital extracts (patients, stays, chronic conditions, laboratory draws,
vaccine doses) are linked into one analysis row per patient, described with
baseline tables and significance tests, and modelled with Kaplan-Meier curves
and Cox proportional-hazards fits.  Every operator takes and returns
DataFrames; only small aggregates ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executors need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
