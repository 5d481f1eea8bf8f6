"""Reporting, analytics and table maintenance for the content-moderation statistics."""
