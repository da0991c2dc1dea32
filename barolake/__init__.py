"""A weather and air-quality data lake on PySpark.

Hourly history is ingested into a raw JSON layer, staged into flat bronze tables and modelled into
typed silver tables, a daily gold report and a labelled training table.
"""

__version__ = "0.2.0"
