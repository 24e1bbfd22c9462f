"""binwatch: monitoring of deployed scoring models on Spark.

Given a catalog of models, monitored variables and bins, and a log of scoring records, the
jobs here sample each monitor's latest records, count the values that fall in each bin and
append the counts to a results table, all as DataFrame plans with one scan of the log. Around
that job sit catalog checks, log profiling, time cleaning, drift measures and streaming forms.
"""

__version__ = "0.1.0"
