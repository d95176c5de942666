"""Batch jobs for ingesting uploads, importing source data, and loading and maintaining the warehouse."""
