"""tripmart: a Spark-native batch and streaming analytics engine for taxi-trip records.

Raw trip files and a zone lookup are loaded into a bronze layer, split into clean trips and
a quarantine of rejects (silver), and summarised into daily and per-zone marts (gold). Every
transformation is a plain ``DataFrame -> DataFrame`` function so Catalyst plans the whole job;
only :mod:`tripmart.plans.warehouse` writes tables.
"""

__all__ = ["schemas"]
