"""moodmill: dictionary-based sentiment scoring of short posts on Spark.

The package builds word lexicons from raw line files, filters and tokenises
posts, scores each post against every lexicon, combines the scores by vote and
reports sentiment overall, by lexicon, by place and over time.  Every step is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
the same code serves batch tables and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
