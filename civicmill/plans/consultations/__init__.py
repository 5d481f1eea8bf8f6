"""Pipelines for public consultation responses: listings, response pages, downloads, attachments and supplied sheets."""
