"""logtally: count log lines per regex-extracted key on Spark, in batch and streaming.

The library reads log lines from text files, a drop directory of landed files or a
Kafka topic, extracts a key (by default the bracketed log level) with a Java regular
expression, keeps total and running counts per key, and turns the counts into
update messages, byte frames for a chart viewer, and chart-ready tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so batch and streaming inputs share the same code and Catalyst plans
the work. Python runs on executors only where Spark has no built-in: gunzip of
landed ``.gz`` files, the Java modified UTF-8 codec for viewer frames that are
not plain UTF-8, bounded heavy-hitter summaries, and regex group counting for
argument checks.
"""

DEFAULT_PATTERN = r"\[([^\]\s]+)\s*\](.*)"
"""Key pattern of the standard jobs: a bracketed, space-free tag, then the message."""

DEFAULT_INDEX = 1
"""Group of ``DEFAULT_PATTERN`` that holds the key."""

PANEL_HEIGHT = 800
"""Pixel height of the viewer's chart panel, used for bar heights."""
