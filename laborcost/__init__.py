"""Person-month labor cost estimation on Spark.

The package turns raw survey worksheet rows, workbook cells and saved API
responses into a monthly cost per person for every target occupation, by two
methods, as lazy DataFrame plans:

- ``sources``: declared-schema readers for the raw tables, survey file
  selection, saved-response parsing, workbook cell tables, CSV and archives.
- ``functions``: Column expressions (cell parsing, code extraction, ratios,
  rounding, checks that fail the job).
- ``operators``: the domain steps (wage observations and panels, code sets,
  factor tables, the two cost methods) and data-quality reports.
- ``plans``: whole jobs that read inputs, run the steps and write tables.
- ``streaming``: Structured Streaming jobs that keep tables current as
  deliveries and responses arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
