"""meterline: monthly taxi-trip analytics on Spark DataFrames.

The package lands and checks monthly trip files from several fleets, conforms
their schemas into one bronze trip table, and derives the gold aggregates and
the wider set of reports, graph, text, model and streaming jobs from it.

Layout:
    sources    reading and writing tables: trip files, landing listings, file
               formats, JDBC, catalog tables, access logs
    functions  column expressions: calendar parts, exact money sums, tokens,
               distribution helpers
    operators  DataFrame -> DataFrame transformations
    plans      jobs: compositions of sources and operators that take a session
               and a data folder and return a DataFrame
    streaming  Structured Streaming transformations and runners
"""

__version__ = "0.1.0"
