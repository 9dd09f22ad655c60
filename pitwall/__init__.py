"""pitwall: race-strategy analytics on Spark.

Cleans the landed timing feed of racing championships (schedules, classifications, qualifying
and laps), merges it into a star schema, splits each driver's race into tyre stints and answers
strategy questions over any number of seasons.
"""

__version__ = "0.1.0"
