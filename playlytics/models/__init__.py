"""Learned scores and segments built with Spark ML from the enriched plays."""
