"""screenstat: analytics for catalogues of rated titles, built on Spark DataFrames.

Subpackages:
  functions  column expressions (number rule, text, genres, bins, calendar)
  sources    readers of the raw tables and dumps, and writers of results
  operators  DataFrame -> DataFrame building blocks of every analysis
  plans      queries over a data folder and the end-to-end jobs
  streaming  Structured Streaming versions of the feed and page jobs
"""
