"""Operators that Spark lacks as one call: nesting, graph, sketches, models."""
