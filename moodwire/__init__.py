"""moodwire: sentiment scoring of customer reviews on Spark, in batch and as a stream.

The package is organised by role:

- ``functions``: column expressions (text clean-up, hashing, event time, the three-way rule).
- ``sources`` / ``sinks``: reading and writing corpora, review CSVs, topics and the document store.
- ``operators``: DataFrame -> DataFrame steps (parse, fill, build, encode, decode, validate, enrich).
- ``model``: the stored hashed-token model and Spark ML training.
- ``streaming``: Structured Streaming jobs built from the same operators.
- ``plans``: end-to-end jobs and reports that read a folder of tables.
"""

__version__ = "0.1.0"
