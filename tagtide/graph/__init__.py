"""Analyses of the tag co-occurrence graph, whose edges connect tags that appear on the same question."""
