"""skyframes: aerial traffic video as Spark DataFrames.

Frames, annotation boxes, depth maps, detections and feed records are tables.
Relational work (parsing, joins, splits, metrics) is expressed with built-in
Spark SQL expressions so Catalyst can prune, push down and code-generate it;
pixel and model work runs on executors in Arrow batches.
"""

__version__ = "0.1.0"
