"""Spark jobs that turn a digital bank's landed JSON batches into a tested analytics warehouse."""

__version__ = "0.2.0"
